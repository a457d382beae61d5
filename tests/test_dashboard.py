"""The dashboard table after late readings, redelivered records and repeated batches."""

from __future__ import annotations

from pathlib import Path

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from tests.helpers import messages
from tremor.plans.ingest import SENSOR_DASHBOARD_SQL
from tremor.streaming.dashboard import Dashboard, read_dashboard, sensor_dashboard
from tremor.streaming.runner import Topic

LIGHT = '{"type":"Light","brightnes":%d,"date":"2026-03-14T%02d:00:10.000+01:00"}'


def test_batches_restarts_and_copies_change_nothing(spark, scratch_dir):
    folder, topic, checkpoint = data_dir("sf0.001"), f"{scratch_dir}/topic", f"{scratch_dir}/checkpoint"
    raw = spark.read.parquet(f"{folder}/sensor_messages.parquet")
    for part in ("offset % 2 = 0", "offset % 3 < 2"):  # a third of the records comes twice
        raw.where(part).coalesce(1).write.mode("append").parquet(topic)
        sensor_dashboard(spark, Topic(folder=topic), f"{scratch_dir}/board", checkpoint,
                         start="earliest", once=True)
    raw.where("offset % 6 = 5").coalesce(1).write.mode("append").parquet(topic)
    sensor_dashboard(spark, Topic(folder=topic), f"{scratch_dir}/board", checkpoint,
                     start="earliest", once=True)
    got = read_dashboard(spark, f"{scratch_dir}/board").collect()
    assert_same_rows(got, duck(folder).execute(SENSOR_DASHBOARD_SQL).fetchall(), rel=1e-9, abs_=1e-9)


def test_late_readings_and_repeated_batches(spark, scratch_dir):
    board = Dashboard(spark, scratch_dir)
    batches = [[("a", LIGHT % (1, 9))], [("a", LIGHT % (5, 10))], [("a", LIGHT % (3, 9)), ("b", "[]")],
               [("a", "no reading")], [("a", LIGHT % (8, 9))], [("a", LIGHT % (8, 10))], [("a", LIGHT % (0, 9))]]
    for n, rows in enumerate(batches):
        for _ in range(2):
            board.update(messages(spark, rows), n)
    got = {r.minute.hour: (r.n, r.mean, r.lowest, r.highest) for r in read_dashboard(spark, scratch_dir).collect()}
    assert got == {8: (4, 3.0, 0.0, 8.0), 9: (2, 6.5, 5.0, 8.0)}
    assert len(list(Path(scratch_dir).glob("hour=*/version=*"))) < len(batches)
