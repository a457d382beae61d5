"""Swappable forecasters, HTTP forwarding with an injected sender, per-batch
counts and the archive file writers."""

from __future__ import annotations

import os

import numpy as np

from tremor.operators import series as S
from tremor.plans import history
from tremor.plans.archive import write_keyed_lines, write_repaired_archive
from tremor.sinks.http import forward_requests
from tremor.sources import archives as A
from tremor.sources.tables import MESSAGES_SCHEMA
from tremor.streaming import ingest as SI
from tremor.streaming.runner import Topic

from .conftest import data_dir
from .helpers import messages
from .test_streaming import split_table


def test_pandas_forecaster_matches_spark_forecaster(spark):
    d = data_dir("sf0.01")

    def last_value(values: np.ndarray, horizon: int):
        return [values[-1]] * horizon

    by_pandas = {r.deviceid: r["values"] for r in
                 history.forecast_with(spark, d, history.pandas_forecaster(last_value)).collect()}
    by_spark = {r.deviceid: r["values"] for r in history.forecast_with_last_value(spark, d).collect()}
    assert by_pandas == by_spark


def test_forward_urls_encode_keys(spark):
    m = messages(spark, [("dev A", "{}"), ("ä/b~c*", None), ("curl", "{}")])
    rows = sorted((r.url, r.body) for r in forward_requests(m, "http://h/in/").collect())
    assert rows == sorted([("http://h/in/dev%20A", "{}"), ("http://h/in/%C3%A4%2Fb~c%2A", "")])


def test_forwarding_stream_counts_acknowledged_posts(spark, scratch_dir):
    split_table(os.path.join(data_dir("sf0.001"), "sensor_messages.parquet"), f"{scratch_dir}/in", 2)
    topic = Topic(folder=f"{scratch_dir}/in", pattern="part-*.parquet", schema=MESSAGES_SCHEMA)

    def accept(url, body, user, password):
        return 201

    SI.forward_messages(spark, topic, "http://h/in", "u", "p", f"{scratch_dir}/counts",
                        f"{scratch_dir}/cp", start="earliest", sender=accept, once=True)
    sent = spark.read.parquet(f"{scratch_dir}/counts").agg({"acknowledged": "sum"}).first()[0]
    want = forward_requests(spark.read.parquet(os.path.join(data_dir("sf0.001"), "sensor_messages.parquet"))
                            .dropDuplicates(["partition", "offset"]), "http://h/in").count()
    assert sent == want


def test_batch_count_stream(spark, scratch_dir):
    src = os.path.join(data_dir("sf0.001"), "sensor_messages.parquet")
    split_table(src, f"{scratch_dir}/in", 3)
    topic = Topic(folder=f"{scratch_dir}/in", pattern="part-*.parquet", schema=MESSAGES_SCHEMA)
    SI.batch_counts_stream(spark, topic, f"{scratch_dir}/counts", f"{scratch_dir}/cp",
                           start="earliest", once=True)
    counts = spark.read.parquet(f"{scratch_dir}/counts")
    assert counts.count() == 3
    assert counts.agg({"records": "sum"}).first()[0] == spark.read.parquet(src).count()


def test_repaired_and_keyed_line_files_read_back(spark, scratch_dir):
    files = spark.createDataFrame(
        [("legacy/t/part-00001", 'dev A: [ {"x": 1} ]devB: [{"x": 2},\n{"x": 3}]'),
         ("archive/x/part-00000.json", '[{"a" : {"x": 1}}, {"b;c" : [1, 2]}]')], "path string, content string")
    write_repaired_archive(spark, files, scratch_dir).count()
    write_keyed_lines(spark, files, scratch_dir).count()
    back = A.read_archive_files(spark, scratch_dir)
    paths = sorted(r.path for r in back.collect())
    assert paths == ["archive/x/part-00000.data", "legacy/t/part-00001.json"]
    repaired = back.where("path = 'legacy/t/part-00001.json'").withColumn("path", back.path.substr(1, 0))
    restored = A.restore_archive(repaired.selectExpr("'archive/r.json' AS path", "content"))
    assert sorted((r.key, r.value) for r in restored.collect()) == [("dev A", '[{"x":1}]'),
                                                                     ("devB", '[{"x":2},{"x":3}]')]
    lines = sorted((r.key, r.value) for r in A.read_keyed_lines(back).collect())
    assert lines == [("a", '{"x":1}'), ("b", 'c;[1,2]')]


def test_publish_forecasts_and_feed_lines(spark, scratch_dir):
    from tremor.sinks.topics import accelerometer_feed_lines, write_topic
    from tremor.sources.feeds import load_accelerometer_feed, load_forecast_feed

    d = data_dir("sf0.01")
    n = history.publish_batch_forecast(spark, d, scratch_dir, batch_id=3)
    published = spark.read.parquet(f"{scratch_dir}/data-analytics")
    assert published.count() == n
    back = load_forecast_feed(published.selectExpr(
        "key", "value", "topic", "0 AS partition", "CAST(0 AS BIGINT) AS offset",
        "current_timestamp() AS timestamp"))
    forecasts = {r.deviceid: r["values"] for r in history.batch_forecast(spark, d).collect()}
    for r in back.collect():
        assert r.valid and np.allclose(r["values"], forecasts[r.deviceid], rtol=1e-12)

    rows = spark.createDataFrame([("dev A", 1.5e-4, -2.0, 0.25)], "deviceid string, x double, y double, z double")
    rows = rows.selectExpr("deviceid", "timestamp_millis(1773475200123) AS date", "x", "y", "z")
    write_topic(accelerometer_feed_lines(rows), scratch_dir, "sensor-reading-accelerometer", 0)
    feed = spark.read.parquet(f"{scratch_dir}/sensor-reading-accelerometer").selectExpr(
        "key", "value", "topic", "0 AS partition", "CAST(0 AS BIGINT) AS offset", "current_timestamp() AS timestamp")
    r = load_accelerometer_feed(feed).first()
    assert (r.valid, r.ms, r.deviceid, r.x, r.y, r.z) == (True, 1773475200123, "dev A", 1.5e-4, -2.0, 0.25)


def test_publish_stream_mirrors_records(spark, scratch_dir):
    src = os.path.join(data_dir("sf0.001"), "sensor_messages.parquet")
    split_table(src, f"{scratch_dir}/in", 2)
    topic = Topic(folder=f"{scratch_dir}/in", pattern="part-*.parquet", schema=MESSAGES_SCHEMA)
    SI.publish_stream(spark, topic, f"{scratch_dir}/out", "mirror", f"{scratch_dir}/cp",
                      start="earliest", once=True)
    got = spark.read.parquet(f"{scratch_dir}/out/mirror")
    want = spark.read.parquet(src).dropDuplicates(["partition", "offset"])
    assert got.count() == want.count()
    assert got.where("key IS NULL").count() == 0
    assert got.where("key = '(none)'").count() == want.where("key IS NULL").count()
    SI.publish_stream(spark, topic, "", "mirror", f"{scratch_dir}/cp2", start="earliest",
                      log_only=True, once=True)


def test_refresh_with_a_swapped_forecaster(spark, scratch_dir):
    from tremor.sources.tables import HISTORY_SCHEMA
    from tremor.streaming import forecast as SF
    src = os.path.join(data_dir("sf0.001"), "accel_history.parquet")
    split_table(src, f"{scratch_dir}/in", 2, order=("arrival_partition", "arrival_offset", "arrival_pos"))
    topic = Topic(topics="", folder=f"{scratch_dir}/in", pattern="part-*.parquet", schema=HISTORY_SCHEMA)
    SF.refresh_forecasts(spark, topic, f"{scratch_dir}/state", f"{scratch_dir}/topics", f"{scratch_dir}/cp",
                         forecaster=history.last_value_forecaster(), once=True)
    got = {r.deviceid: r["values"] for r in SF.last_publication(spark, f"{scratch_dir}/state").collect()}
    want = {r.deviceid: r["values"] for r in history.forecast_with_last_value(spark, data_dir("sf0.001")).collect()}
    assert got == want
