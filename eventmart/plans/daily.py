"""The nightly job: append new messages to the warehouse and bring its daily report up to date."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from eventmart.functions.tables import rows_table
from eventmart.operators import sinks
from eventmart.operators.daily import FIGURES, changed_days, daily_report
from eventmart.plans.common import messages
from eventmart.plans.loads import append_records, import_history
from eventmart.session import prepare_session, work_dir

REPORT_TYPES = "orders bigint, order_value double, units bigint, stock_change bigint, active_users bigint, facts bigint, day date"


def report_dir(root: str) -> str:
    return os.path.join(root, "reports", "daily")


def write_report(spark: SparkSession, root: str, days: list[dt.date] | None = None) -> None:
    """Compute the report from the warehouse tables, for all days or for `days`, and replace exactly those.

    A day that lost its last row stays as a row without facts, which readers leave out.
    """
    found = daily_report(lambda kind: sinks.read_target(spark, root, kind), days)
    if days is not None:
        wanted = rows_table(spark, StructType([StructField("day", DateType())]), [(day,) for day in days])
        found = wanted.join(found, "day", "left").fillna(0)
    writer = found.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "static" if days is None else "dynamic")
    writer.partitionBy("day").parquet(report_dir(root))


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored report: one row per day with a current header, a movement or an activity."""
    return spark.read.schema(REPORT_TYPES).parquet(report_dir(root)).filter("facts > 0").select("day", *FIGURES)


def append_and_refresh(spark: SparkSession, raw: DataFrame, root: str, load_id: str) -> list[dt.date]:
    """Append messages to the warehouse as load `load_id`, at their publish times, and renew the days that this changes.

    Loading the same id again replaces that load. Returns the renewed days; days that only an
    earlier content of the load touched are among them.
    """
    read = lambda kind: sinks.read_target(spark, root, kind)
    days = changed_days(read, load_id)
    append_records(spark, raw, root, load_id, F.col("publish_time"))
    days = sorted({*days, *changed_days(read, load_id)})
    if days:
        write_report(spark, root, days)
    return days


def refresh_daily_report(spark: SparkSession, tables_dir: str, root: str | None = None, load_id: str = "nightly") -> DataFrame:
    """Append the stored messages to the warehouse that holds the history, and read its daily report.

    Without `root`, a new warehouse is filled with the history and its report first.
    """
    prepare_session(spark)
    if root is None:
        root = work_dir(spark, "daily")
        import_history(spark, tables_dir, root)
        write_report(spark, root)
    append_and_refresh(spark, messages(spark, tables_dir), root, load_id)
    return read_report(spark, root)
