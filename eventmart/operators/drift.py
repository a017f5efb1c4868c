"""What producers really send: every key and value type found in the payloads.

Parsed payloads are walked one nesting level at a time. Each level's objects and arrays are written
to a table, from which the next level is read, so payloads may be nested to any depth and no level
is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventmart.functions.tables import rows_table
from eventmart.schemas import EVENT_TYPES, REQUIRED_KEYS

#: Containers inside an event, with the name of the keys that they must carry.
NESTED = {"order": {"items[]": "item", "shipping_address": "shipping_address"}, "user_activity": {"metadata": "metadata"}}


def json_type(kind: Column) -> Column:
    """object, array, string, number, boolean or null, by the name of a variant's type."""
    named = F.when(kind == "VOID", "null").when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(kind))
    return named.otherwise("number")


def documented_paths() -> list[tuple[str, str]]:
    """Event type and path of every documented value."""
    paths = []
    for event_type in EVENT_TYPES:
        paths += [(event_type, key) for key in ["event_type", *REQUIRED_KEYS[event_type]]]
        for place, keys in NESTED.get(event_type, {}).items():
            paths += [(event_type, f"{place}.{key}") for key in REQUIRED_KEYS[keys]]
            paths += [(event_type, place)] if place.endswith("[]") else []
    return paths


def _inner_values(container: Column) -> Column:
    """Path and value of what an object or array (path, value) holds directly."""
    path, value = container["path"], container["value"]

    def named(name: Column, inner: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(inner), "^[A-Z]+", 0)
        return F.struct(name.alias("path"), kind.alias("kind"), inner.alias("value"))

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    return F.coalesce(
        F.transform(fields, lambda field: named(F.concat_ws(".", path, field["key"]), field["value"])),
        F.transform(elements, lambda element: named(F.concat(path, F.lit("[]")), element)),
    )


def payload_values(parsed: DataFrame, place: str) -> DataFrame:
    """What each event holds below its top: event_type and found, its distinct values as `json type:path`.

    `parsed` has event_type and ev, the event as VARIANT (null: left out). A path joins keys by dots;
    [] stands for the elements of an array. An event stays one row, so its values meet without a
    shuffle. Levels are written below `place`, each with the events that reach it.
    """
    spark = parsed.sparkSession
    top = F.array(F.struct(F.lit(None).cast("string").alias("path"), F.col("ev").alias("value")))
    nothing = F.array().cast("array<string>")
    level, depth = parsed.filter(F.col("ev").isNotNull()).select("event_type", nothing.alias("found"), top.alias("open")), 0
    while True:
        inner = level.select("event_type", "found", F.flatten(F.transform("open", _inner_values)).alias("values"))
        typed = F.transform("values", lambda v: F.concat(json_type(v["kind"]), F.lit(":"), v["path"]))
        has_more = F.filter("values", lambda v: v["kind"].isin("OBJECT", "ARRAY"))
        folder = os.path.join(place, f"depth={depth}")
        found = inner.select("event_type", F.array_distinct(F.concat("found", typed)).alias("found"), has_more.alias("open"))
        found.withColumn("open", F.when(F.size("open") > 0, F.col("open"))).write.parquet(folder)
        level = spark.read.parquet(folder).filter(F.col("open").isNotNull())
        if level.isEmpty():
            return spark.read.parquet(place).filter(F.col("open").isNull()).select("event_type", "found")
        depth += 1


def payload_drift(parsed: DataFrame, place: str) -> DataFrame:
    """Messages per event type, path and JSON type, and whether the event contract has that path.

    `parsed` holds each message once.
    """
    values = payload_values(parsed, place).select("event_type", F.explode("found").alias("value"))
    counted = values.groupBy("event_type", "value").agg(F.count(F.lit(1)).alias("messages"))
    path, kind = F.expr("substr(value, locate(':', value) + 1)"), F.substring_index("value", ":", 1)
    each = counted.select("event_type", path.alias("path"), kind.alias("json_type"), "messages")
    schema = StructType([StructField("event_type", StringType()), StructField("path", StringType())])
    known = rows_table(parsed.sparkSession, schema, documented_paths()).withColumn("documented", F.lit(True))
    return each.join(known, ["event_type", "path"], "left").select(
        "event_type", "path", "json_type", "messages", F.coalesce("documented", F.lit(False)).alias("documented")
    )
