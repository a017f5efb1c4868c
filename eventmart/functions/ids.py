"""Deterministic UUID-shaped ids.

Ids derived from a hash of what identifies a record (its kind, message and position) are the
same every time the same message is processed, so a replayed batch rewrites identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_parts(*parts: Column | str) -> Column:
    """Lower-case version-8 UUID text from the SHA-256 of the parts joined with '|'.

    The hash supplies 122 bits; the version nibble is 8 and the variant bits are 10.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.sha2(F.concat_ws("|", *[c.cast("string") for c in cols]), 256)
    variant_nibble = F.substring(
        F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1
    )
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-8"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant_nibble,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )


# The same rule in SQL, for checking the ids outside Spark: {parts} is a '|'-joined text.
UUID_FROM_TEXT_SQL = (
    "substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-8' || substr(h, 14, 3) || '-' || "
    "substr('89ab', (('0x' || substr(h, 17, 1))::int % 4) + 1, 1) || substr(h, 18, 3) || '-' || substr(h, 21, 12)"
)

UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
