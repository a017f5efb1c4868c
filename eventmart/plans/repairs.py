"""Repairing a warehouse: lost rows from the archive, rejected messages after a producer's bug."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.restore import restore_tables
from eventmart.operators.retries import retry_rejects
from eventmart.plans.common import DEFAULT_LOAD_TIME
from eventmart.plans.loads import counts_now, load_report
from eventmart.plans.streams import stream_events_to_tables
from eventmart.schemas import RECORD_KINDS
from eventmart.session import prepare_session, work_dir


def restore_tables_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Refill the record tables of a warehouse from its archive; rows left, restored and present per table."""
    prepare_session(spark)
    before = counts_now(spark, root, RECORD_KINDS).withColumnRenamed("rows_before", "rows_left")
    restore_tables(spark, root)
    both = before.join(load_report(spark, root, RECORD_KINDS).withColumnRenamed("rows", "rows_after"), "target")
    return both.select("target", "rows_left", (F.col("rows_after") - F.col("rows_left")).alias("rows_restored"), "rows_after")


def retry_rejected_messages(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    retry_id: str = "retry",
    load_time: dt.datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load rejected messages again, reading absent plain fields as null; one row per reject.

    Without `root`, the stored topic is first streamed into a new warehouse.
    """
    prepare_session(spark)
    if root is None:
        root = work_dir(spark, "retry")
        stream_events_to_tables(spark, tables_dir, root)
    return retry_rejects(spark, root, retry_id, load_time)
