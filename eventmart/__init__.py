"""eventmart: load a mixed stream of JSON e-commerce events into analytics tables with Spark.

The package parses, validates and normalizes order, inventory and user-activity messages
into five record tables with lineage, archives every record as JSON, and provides the
audits, joins and reports that run over the loaded history.

Layout:
    functions/  column expressions (ids, lineage labels, time parsing, JSON checks, labels)
    sources/    readers for the message topic (batch and stream) and for stored tables
    operators/  DataFrame-to-DataFrame transforms (parse, validate, extract, audit, report)
    plans/      end-to-end jobs over a folder of tables, including the writing jobs
    streaming/  Structured Streaming jobs (stream load, stateful running views)
"""

from eventmart.session import prepare_session, work_dir

__all__ = ["prepare_session", "work_dir"]
