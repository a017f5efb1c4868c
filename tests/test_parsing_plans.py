"""Payloads are parsed once, however many checks and results use them."""

from eventmart.operators.messages import dedupe_messages
from eventmart.operators.validate import accepted, classify_messages
from eventmart.plans import events
from eventmart.plans.common import messages


def test_message_fan_out_reads_the_messages_once(spark, small, capsys):
    events.records_per_message(spark, small).explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_filters_do_not_repeat_the_parsing(spark, small, capsys):
    accepted(classify_messages(dedupe_messages(messages(spark, small)))).explain()
    # Once as an array, once as a field.
    assert capsys.readouterr().out.count("parseJson") <= 2
