"""Inputs and parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.messages import dedupe_messages
from eventmart.operators.records import stamp_lineage
from eventmart.operators.validate import accepted, classify_messages
from eventmart.session import prepare_session
from eventmart.sources.messages import read_event_batch
from eventmart.sources.tables import read_table, table_path

# Load instant used when a job is run without one: after every message in the topic and
# every row of the loaded history, with milliseconds so the source_file label shows them.
DEFAULT_LOAD_TIME = dt.datetime(2026, 5, 19, 6, 30, 15, 250000, tzinfo=dt.timezone.utc)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic messages stored as ``event_messages``."""
    prepare_session(spark)
    return read_event_batch(spark, table_path(tables_dir, "event_messages"))


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages, parsed and classified."""
    return classify_messages(dedupe_messages(messages(spark, tables_dir)))


def stamped(spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Accepted distinct messages with their lineage."""
    return stamp_lineage(accepted(classified(spark, tables_dir)), load_time)


def history(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, with the session prepared for UTC."""
    prepare_session(spark)
    return read_table(spark, tables_dir, name)
