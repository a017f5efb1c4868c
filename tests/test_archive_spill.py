"""Archiving needs no room on disk besides the archive, however many records a task writes."""

import json
import os
import subprocess
import sys
from pathlib import Path

# In a session of its own, as only a new session can make sorts spill early and log what its tasks spilled.
ARCHIVE = """
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventmart.operators import sinks
from eventmart.operators.records import stamp_lineage
from eventmart.operators.validate import accepted, classify_messages
from eventmart.session import prepare_session

root = sys.argv[1]
settings = {
    "spark.ui.enabled": "false",
    "spark.shuffle.spill.numElementsForceSpillThreshold": "10",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.dir": f"file://{root}/log",
}
spark = prepare_session(SparkSession.builder.master("local[2]").config(map=settings).getOrCreate())
# Events made up for this test.
order = '''{"event_type": "order", "order_id": "o", "customer_id": "c", "order_date": "2026-05-04", "status": "pending",
 "items": [{"product_id": "p", "product_name": "Bag", "quantity": 1, "price": 2.5}],
 "shipping_address": {"street": "1 Test Road", "city": "Testham", "country": "Testland"}, "total_amount": 2.5}'''
movement = '''{"event_type": "inventory", "inventory_id": "i", "product_id": "p", "warehouse_id": "w", "quantity_change": 1,
 "reason": "sale", "timestamp": "2026-05-04T00:00:00Z"}'''
activity = '''{"event_type": "user_activity", "user_id": "u", "activity_type": "login", "ip_address": "192.0.2.1", "user_agent": "test",
 "timestamp": "2026-05-04T00:00:00Z", "metadata": {"session_id": "s", "platform": "web"}}'''
payloads = F.array(F.lit(order), F.lit(movement), F.lit(activity))
raw = spark.range(300).select(F.col("id").cast("string").alias("message_id"), payloads[(F.col("id") % 3).cast("int")].cast("binary").alias("data"))
sinks.create_tables(spark, f"{root}/warehouse")
stamped = stamp_lineage(accepted(classify_messages(raw)), dt.datetime(2026, 5, 19, tzinfo=dt.timezone.utc))
sinks.write_archive(stamped, f"{root}/warehouse", "load")
assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
spark.stop()
"""


def test_archive_is_written_without_spilling(spark, scratch):
    os.makedirs(f"{scratch}/log")
    repo = str(Path(__file__).parent.parent)
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")} | {"PYTHONPATH": os.pathsep.join([repo, *sys.path])}
    subprocess.run([sys.executable, "-c", ARCHIVE, scratch], check=True, env=env, timeout=300)
    (log,) = (path for path in Path(scratch, "log").iterdir() if not path.name.startswith("."))
    events = [json.loads(line) for line in log.read_text().splitlines()]
    spilled = [e["Task Metrics"]["Disk Bytes Spilled"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    assert spilled and sum(spilled) == 0
    counts = spark.read.text(f"{scratch}/warehouse/archive").groupBy("record_type").count().collect()
    assert dict(map(tuple, counts)) == {k: 100 for k in ("order", "item", "shipping_address", "inventory", "user_activity")}
