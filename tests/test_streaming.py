"""Streams over several micro-batches equal the batch results, also after a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tremor.operators import ingest as I
from tremor.sources.feeds import load_accelerometer_feed
from tremor.sources.tables import MESSAGES_SCHEMA
from tremor.streaming import ingest as SI
from tremor.streaming.runner import Topic

from .compare import assert_same_rows
from .conftest import data_dir


def split_table(src: str, out_dir: str, parts: int, order=("partition", "offset")) -> None:
    """Write a table as ``parts`` files in arrival order, one micro-batch each."""
    t = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    os.makedirs(out_dir, exist_ok=True)
    for i in range(parts):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       os.path.join(out_dir, f"part-{i:03d}.parquet"))


def _topic(folder: str, topics: str = "sensor-reading") -> Topic:
    return Topic(topics=topics, folder=folder, pattern="part-*.parquet", schema=MESSAGES_SCHEMA)


def test_resume_only_start_needs_a_checkpoint(spark, scratch_dir):
    import pytest
    src = os.path.join(data_dir("sf0.001"), "sensor_messages.parquet")
    split_table(src, f"{scratch_dir}/in", 2)
    topic = _topic(f"{scratch_dir}/in")
    with pytest.raises(RuntimeError):
        SI.read_messages(spark, topic, f"{scratch_dir}/out", f"{scratch_dir}/cp", start="none", once=True)
    SI.read_messages(spark, topic, f"{scratch_dir}/out", f"{scratch_dir}/cp", start="earliest", once=True)
    first = SI.landed_messages(spark, f"{scratch_dir}/out", MESSAGES_SCHEMA).count()
    split_table(src, f"{scratch_dir}/more", 1)
    os.rename(f"{scratch_dir}/more/part-000.parquet", f"{scratch_dir}/in/part-500.parquet")
    SI.read_messages(spark, topic, f"{scratch_dir}/out", f"{scratch_dir}/cp", start="none", once=True)
    landed = spark.read.parquet(f"{scratch_dir}/out")
    assert landed.count() == 2 * spark.read.parquet(src).count()
    assert SI.landed_messages(spark, f"{scratch_dir}/out", MESSAGES_SCHEMA).count() == first


def test_latest_start_skips_files_present_at_first_start(spark, scratch_dir):
    import time
    src = os.path.join(data_dir("sf0.001"), "sensor_messages.parquet")
    split_table(src, f"{scratch_dir}/in", 2)
    topic = _topic(f"{scratch_dir}/in")
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    SI.read_messages(spark, topic, out, cp, start="latest", once=True)
    assert spark.read.parquet(out).count() == 0 if os.path.exists(out) else True
    time.sleep(1.1)
    split_table(src, f"{scratch_dir}/more", 1)
    os.rename(f"{scratch_dir}/more/part-000.parquet", f"{scratch_dir}/in/part-700.parquet")
    SI.read_messages(spark, topic, out, cp, start="latest", once=True)
    assert spark.read.parquet(out).count() == spark.read.parquet(src).count()


def test_routing_can_quarantine_rejects(spark, scratch_dir):
    src = os.path.join(data_dir("odd"), "sensor_messages.parquet")
    split_table(src, f"{scratch_dir}/in", 2)
    root = f"{scratch_dir}/tables"
    SI.route_sensors(spark, _topic(f"{scratch_dir}/in"), root, f"{scratch_dir}/cp", start="earliest",
                     quarantine=True, once=True)
    got = SI.quarantined(spark, root)
    want = I.rejected_readings(spark.read.parquet(src))
    assert_same_rows(got.collect(), want.select(*got.columns).collect())
