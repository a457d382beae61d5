"""Stored tables read as topics, whether they are one file or a folder of files."""

from __future__ import annotations

import os

import pytest
from tremor.streaming import runner
from .conftest import data_dir
from .test_streaming import split_table

TABLES = ("sensor_messages", "accel_history", "accel_feed", "forecast_feed")


def test_batches_are_cut_by_bytes(spark, scratch_dir):
    source = os.path.join(data_dir("sf0.001"), "sensor_messages.parquet")
    folder = f"{scratch_dir}/sensor_messages.parquet"
    split_table(source, folder, 6)
    most = 2 * max(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder))
    topic, sizes = runner.files_topic(spark, scratch_dir, "sensor_messages", bytes_per_trigger=most), []
    writer = (runner.read_stream(spark, topic, "earliest").writeStream
              .option("checkpointLocation", f"{scratch_dir}/checkpoint")
              .foreachBatch(lambda batch, _: sizes.append(batch.count())))
    runner.run(runner.with_trigger(writer, None, once=True), once=True)
    assert len(sizes) == 3 and sum(sizes) == spark.read.parquet(source).count()
