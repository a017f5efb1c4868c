"""Parsing payloads and deciding, per message, whether it is accepted, rejected or dropped.

Payloads are parsed once into Spark's VARIANT type inside the JVM. VARIANT keeps the exact
JSON type of every value, tells an absent key (SQL NULL) from a JSON null, and with
``spark.sql.variant.allowDuplicateKeys`` a repeated key keeps its later value. Outcomes:

* ``malformed``: not UTF-8, empty or blank, not JSON, not an object, or text after the object;
* routed by exact ``event_type`` to order, inventory or user_activity, anything else dropped;
* for routed messages the first failing check: ``missing_key``, ``bad_shape``, ``bad_type``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.tables import label_table
from eventmart.functions.times import DATE_OR_DATETIME_PATTERN, DATE_PATTERN, DATETIME_PATTERN
from eventmart.schemas import EVENT_TYPES, REQUIRED_KEYS

OUTCOMES = [
    "accepted_order",
    "accepted_inventory",
    "accepted_user_activity",
    "rejected_malformed",
    "rejected_missing_key",
    "rejected_bad_shape",
    "rejected_bad_type",
    "dropped",
]
ROUTES = ["order", "inventory", "user_activity", "dropped"]

# A payload is checked wrapped as ``[payload]`` and as ``{"k": payload}``. The parser ignores
# text after the first complete value; every kind of trailing text breaks at least one of the
# two wrappings, so both must parse, and the array must hold exactly one value. Only trailing
# text that starts with ']' survives the array wrapping, so the second parse is needed only
# for payloads containing ']'.
_TEXT = "try_validate_utf8(cast(data as string))"
_AS_ARRAY_OF_TEXT = "try_parse_json(concat('[', _payload_text, ']'))"
_AS_FIELD_OF_TEXT = "try_parse_json(concat('{\"k\":', _payload_text, '}'))"


def _kind(expr: str) -> str:
    return f"schema_of_variant({expr})"


def _get(obj: str, key: str) -> str:
    return f"variant_get({obj}, '$.{key}')"


def _is_object(expr: str) -> str:
    return f"coalesce(startswith({_kind(expr)}, 'OBJECT'), false)"


def _any_missing(obj: str, keys: list[str]) -> str:
    return "(" + (" or ".join(f"{_get(obj, k)} is null" for k in keys) or "false") + ")"


def _is_number(kind: str) -> str:
    return f"({kind} in ('BIGINT', 'DOUBLE', 'FLOAT') or startswith({kind}, 'DECIMAL'))"


def _bad_integer(obj: str, key: str) -> str:
    kind = _kind(_get(obj, key))
    return f"({kind} <> 'VOID' and {kind} <> 'BIGINT')"


def _bad_number(obj: str, key: str) -> str:
    kind = _kind(_get(obj, key))
    return f"({kind} <> 'VOID' and not {_is_number(kind)})"


def _text(obj: str, key: str) -> str:
    return f"try_variant_get({obj}, '$.{key}', 'string')"


def _bad_instant(obj: str, key: str) -> str:
    kind = _kind(_get(obj, key))
    text = _text(obj, key)
    return (
        f"({kind} <> 'VOID' and ({kind} <> 'STRING' or not rlike({text}, r'{DATETIME_PATTERN}') "
        f"or try_cast({text} as timestamp) is null))"
    )


def _bad_date(obj: str, key: str) -> str:
    kind = _kind(_get(obj, key))
    text = _text(obj, key)
    parsed = (
        f"case when rlike({text}, r'{DATE_PATTERN}') then try_cast({text} as date) "
        f"else try_cast({text} as timestamp) end"
    )
    return (
        f"({kind} <> 'VOID' and ({kind} <> 'STRING' or not rlike({text}, r'{DATE_OR_DATETIME_PATTERN}') "
        f"or ({parsed}) is null))"
    )


_ITEMS = "try_variant_get(ev, '$.items', 'array<variant>')"
_ADDRESS = _get("ev", "shipping_address")
_METADATA = _get("ev", "metadata")


def _order_checks(required: dict[str, list[str]]) -> tuple[str, str, str]:
    item_missing = _any_missing("e", required["item"])
    missing = (
        f"({_any_missing('ev', required['order'])}"
        f" or coalesce(exists({_ITEMS}, e -> {_is_object('e')} and {item_missing}), false)"
        f" or ({_is_object(_ADDRESS)} and {_any_missing(_ADDRESS, required['shipping_address'])}))"
    )
    shape = (
        f"({_ITEMS} is null or exists({_ITEMS}, e -> not {_is_object('e')})"
        f" or not {_is_object(_ADDRESS)})"
    )
    bad_item = f"{_bad_integer('e', 'quantity')} or {_bad_number('e', 'price')}"
    types = (
        f"({_bad_number('ev', 'total_amount')} or {_bad_date('ev', 'order_date')}"
        f" or exists({_ITEMS}, e -> {bad_item}))"
    )
    return missing, shape, types


def _inventory_checks(required: dict[str, list[str]]) -> tuple[str, str, str]:
    missing = _any_missing("ev", required["inventory"])
    types = f"({_bad_integer('ev', 'quantity_change')} or {_bad_instant('ev', 'timestamp')})"
    return missing, "false", types


def _activity_checks(required: dict[str, list[str]]) -> tuple[str, str, str]:
    missing = (
        f"({_any_missing('ev', required['user_activity'])}"
        f" or ({_is_object(_METADATA)} and {_any_missing(_METADATA, required['metadata'])}))"
    )
    shape = f"(not {_is_object(_METADATA)})"
    types = _bad_instant("ev", "timestamp")
    return missing, shape, types


def _reason_expr(required: dict[str, list[str]]) -> str:
    branches = []
    for kind, checks in (
        ("order", _order_checks(required)),
        ("inventory", _inventory_checks(required)),
        ("user_activity", _activity_checks(required)),
    ):
        missing, shape, types = checks
        branches.append(
            f"when event_type = '{kind}' then case when {missing} then 'missing_key' "
            f"when {shape} then 'bad_shape' when {types} then 'bad_type' end"
        )
    return "case when is_malformed then 'malformed' " + " ".join(branches) + " end"


def _computed_once(value: Column) -> Column:
    """The same value, as one that Spark computes where it stands.

    Spark moves a filter on a column below the step that computes it and repeats the computation
    there. For parsed payloads that means parsing them again for each check of a filter. A value that
    might depend on the partition stays in place; partition numbers are never negative, so this one does not.
    """
    return F.coalesce(value, F.when(F.spark_partition_id() < 0, F.lit(None)))


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Add ``is_malformed``, ``event_type`` (the top-level string, else NULL) and ``ev``,
    the parsed event object as VARIANT (NULL when malformed)."""
    wrapped = messages.withColumns({"_payload_text": F.expr(_TEXT)}).withColumns({"_as_array": F.expr(_AS_ARRAY_OF_TEXT)})
    malformed = F.expr(
        "_payload_text is null or _as_array is null"
        " or variant_get(_as_array, '$[0]') is null or variant_get(_as_array, '$[1]') is not null"
        " or not rlike(_payload_text, '^[ \\t\\r\\n]*[{]')"
        f" or (contains(_payload_text, ']') and {_AS_FIELD_OF_TEXT} is null)"
    )
    parsed = wrapped.withColumn("is_malformed", _computed_once(malformed)).withColumn(
        "ev", F.when(~F.col("is_malformed"), F.expr("variant_get(_as_array, '$[0]')"))
    )
    event_type = F.expr(
        f"case when {_kind(_get('ev', 'event_type'))} = 'STRING' then {_text('ev', 'event_type')} end"
    )
    return parsed.withColumn("event_type", event_type).drop("_payload_text", "_as_array")


def classify_messages(messages: DataFrame, required: dict[str, list[str]] = REQUIRED_KEYS, kind: str | None = None) -> DataFrame:
    """Parse and classify distinct messages, which must carry the `required` keys; with `kind`, only those
    of that event type, so that the others are not checked.

    Adds ``is_malformed``, ``event_type``, ``ev``, ``route`` (order, inventory, user_activity,
    dropped; NULL when malformed), ``reason`` (NULL unless rejected) and ``outcome``.
    """
    parsed = parse_payloads(messages)
    if kind is not None:
        parsed = parsed.filter(F.col("event_type") == kind)
    route = F.when(F.col("is_malformed"), F.lit(None)).when(
        F.col("event_type").isin(EVENT_TYPES), F.col("event_type")
    ).otherwise(F.lit("dropped"))
    with_reason = parsed.withColumn("route", route).withColumn("reason", _computed_once(F.expr(_reason_expr(required))))
    outcome = (
        F.when(F.col("reason").isNotNull(), F.concat(F.lit("rejected_"), F.col("reason")))
        .when(F.col("route") == "dropped", F.lit("dropped"))
        .otherwise(F.concat(F.lit("accepted_"), F.col("route")))
    )
    return with_reason.withColumn("outcome", outcome)


def accepted(classified: DataFrame, kind: str | None = None) -> DataFrame:
    """Accepted messages, optionally of one event kind."""
    ok = classified.filter(F.col("reason").isNull() & F.col("route").isin(EVENT_TYPES))
    return ok if kind is None else ok.filter(F.col("route") == kind)


def for_loading(classified: DataFrame) -> DataFrame:
    """The columns a load needs from classified messages. The raw payload is kept only for
    rejected messages, the only ones whose bytes are written again, which roughly halves
    what a load caches."""
    kept = [c for c in classified.columns if c not in ("data", "ordering_key", "deliveries", "max_attempt")]
    return classified.select(*kept, F.when(F.col("reason").isNotNull(), F.col("data")).alias("data"))


def fail_on_rejects(classified: DataFrame) -> DataFrame:
    """Strict mode: the job fails on the first rejected message, naming it and its reason,
    as a loader without a rejects table would."""
    message = F.concat(F.lit("message "), F.col("message_id"), F.lit(" rejected: "), F.col("reason"))
    return classified.filter(F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull())


def rejects(classified: DataFrame) -> DataFrame:
    """The rejects table: message_id, reason and the raw payload."""
    return classified.filter(F.col("reason").isNotNull()).select("message_id", "reason", "data")


def count_labels(rows: DataFrame, label_col: str, labels: list[str], out_col: str | None = None) -> DataFrame:
    """Rows per label, with every label of ``labels`` present (0 when it has no rows).

    The counts are unioned with a zero row per label and summed again: a few rows more in
    the final aggregate instead of a join.
    """
    out_col = out_col or label_col
    counts = rows.groupBy(F.col(label_col).alias(out_col)).agg(F.count(F.lit(1)).alias("messages"))
    zeros = label_table(rows.sparkSession, out_col, labels).withColumn("messages", F.lit(0).cast("bigint"))
    return counts.unionByName(zeros).groupBy(out_col).agg(F.sum("messages").cast("bigint").alias("messages"))


def route_counts(classified: DataFrame) -> DataFrame:
    """Messages per route among non-malformed messages; all four routes appear."""
    return count_labels(classified.filter(~F.col("is_malformed")), "route", ROUTES)


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Messages per outcome; all eight outcomes appear and the counts sum to the messages."""
    return count_labels(classified, "outcome", OUTCOMES)
