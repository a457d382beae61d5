"""Physical plans: no Python on the ingest and forecast paths, pruned scans,
pushed filters, and no cartesian products."""

from __future__ import annotations

import pytest

from tremor.plans import history, ingest, speed

from .conftest import data_dir

PATHS = {
    "accelerometer_second_means": ingest.accelerometer_second_means,
    "extract_gyro": ingest.extract_gyro,
    "rejected_readings": ingest.rejected_readings,
    "batch_forecast": history.batch_forecast,
    "trim_series": history.trim_series,
    "combined_forecast": speed.combined_forecast,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PATHS))
def test_no_python_and_no_cartesian(spark, name):
    plan = _plan(PATHS[name](spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(ingest.accelerometer_second_means(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<key:string,value:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    assert "topic" not in plan.split("ReadSchema:")[1].split(">")[0]


def test_device_predicate_reaches_the_scan(spark):
    plan = _plan(history.scan_sensor_table(spark, data_dir("sf0.01"), device="abc"))
    assert "PushedFilters: [IsNotNull(deviceid), EqualTo(deviceid,abc)]" in plan
