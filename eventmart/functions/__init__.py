"""Column expressions shared by the operators. All run inside the JVM except canonical_label."""

from eventmart.functions.ids import uuid_from_parts
from eventmart.functions.lineage import source_file_label
from eventmart.functions.times import parse_event_date, parse_instant, utc_day
from eventmart.functions.labels import canonical_label

__all__ = [
    "uuid_from_parts",
    "source_file_label",
    "parse_event_date",
    "parse_instant",
    "utc_day",
    "canonical_label",
]
