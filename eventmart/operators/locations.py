"""Canonical city and country labels, so spelling variants group together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.labels import canonical_label


def normalize_location_labels(addresses: DataFrame) -> DataFrame:
    """Address rows per canonical (city, country): NFC, trimmed, inner white space collapsed,
    case-folded; empty becomes null. Repeats are counted. Each distinct spelling is normalized once."""
    spellings = addresses.groupBy("city", "country").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.select(
        canonical_label(F.col("city")).alias("city_key"), canonical_label(F.col("country")).alias("country_key"), "n"
    )
    return keyed.groupBy("city_key", "country_key").agg(F.sum("n").alias("addresses"))
