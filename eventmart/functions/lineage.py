"""The source file label stamped on every record of a message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_file_label(kind: Column, load_time: Column) -> Column:
    """kind, '_', load time as yyyyMMddHHmmss, then the last four digits of its epoch milliseconds.

    A load at 2025-02-08 13:09:17.123 UTC labels an order ``order_202502081309177123``.
    Needs a UTC session time zone.
    """
    millis4 = F.lpad(F.pmod(F.unix_millis(load_time), F.lit(10000)).cast("string"), 4, "0")
    return F.concat(kind, F.lit("_"), F.date_format(load_time, "yyyyMMddHHmmss"), millis4)
