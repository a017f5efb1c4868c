"""Small constant tables built inside the JVM.

Building them from Python lists would create a Python-backed scan and start Python workers
for a handful of rows; these stay in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def label_table(spark: SparkSession, column: str, labels: Iterable[str]) -> DataFrame:
    """One string column holding the given labels, one row each."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in labels])).alias(column))


def rows_table(spark: SparkSession, schema: StructType, rows: Iterable[tuple]) -> DataFrame:
    """A table of the given literal rows with the given schema."""
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    if not structs:
        return empty_table(spark, schema)
    return spark.range(1).select(F.inline(F.array(*structs)))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows, with the given schema."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
