"""Readers for the event topic and for stored tables."""

from eventmart.sources.messages import from_kafka_records, read_event_batch, read_event_stream, read_payload_files
from eventmart.sources.tables import read_table, table_path

__all__ = ["from_kafka_records", "read_event_batch", "read_event_stream", "read_payload_files", "read_table", "table_path"]
