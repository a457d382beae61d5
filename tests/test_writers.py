"""Several jobs on the same tables, topics and folders keep each other's data."""

from __future__ import annotations

import glob
import os
import time

from tests.conftest import data_dir
from tests.helpers import messages
from tremor.plans import archive
from tremor.sinks.topics import write_topic
from tremor.sources.feeds import load_forecast_feed
from tremor.sources.tables import MESSAGES_SCHEMA
from tremor.streaming import ingest as SI
from tremor.streaming.ingest import  table_counts
from tremor.streaming.runner import Topic


def reading(x: float) -> str:
    return f'{{"type":"Accelerometer","date":"2026-03-14T09:00:00.000+01:00","x":{x},"y":0.5,"z":-1.5}}'


def test_a_late_file_with_an_old_time_is_read(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    messages(spark, [("old", reading(1), 1)]).coalesce(1).write.parquet(folder)
    topic = Topic(folder=folder, pattern="part-*.parquet", schema=MESSAGES_SCHEMA)
    land = lambda: SI.read_messages(spark, topic, f"{scratch_dir}/out", f"{scratch_dir}/cp", once=True)
    land()
    messages(spark, [("late", reading(2), 2)]).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        os.utime(f"{folder}/{name}", (time.time() - 3600,) * 2)
    land()
    got = SI.landed_messages(spark, f"{scratch_dir}/out", MESSAGES_SCHEMA)
    assert [r.key for r in got.collect()] == ["late"]


def test_a_second_publication_is_added(spark, scratch_dir):
    for i in range(2):
        lines = spark.createDataFrame([("a", f"{i}000 ; a ; 1.5")], "key string, value string")
        write_topic(lines, scratch_dir, "data-analytics")
    feed = load_forecast_feed(spark.read.parquet(f"{scratch_dir}/data-analytics"))
    assert sorted(r["values"][0] for r in feed.collect()) == [1.5, 1.5]


def test_a_second_replay_changes_nothing(spark, scratch_dir):
    root, folder = f"{scratch_dir}/tables", data_dir("sf0.001")
    counts = [r.asDict() for r in archive.replay_archive_to_tables(spark, folder, root).collect()]
    stored = table_counts(spark, root).orderBy("table_name").collect()
    archive.replay_archive_to_tables(spark, folder, root)
    assert table_counts(spark, root).orderBy("table_name").collect() == stored
    rows = {r.table_name: r.rows for r in stored}
    accelerometer = next(c for c in counts if c["sensortype"] == "Accelerometer")
    assert rows["accelerometer"] == accelerometer["readings"] > 0 and rows["gyro"] > 0
