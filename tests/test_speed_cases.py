"""Feeds, the speed-layer trend, the blend and throughput on small inputs."""

from __future__ import annotations

import datetime as dt
import math

from tremor.operators import blend as B
from tremor.operators import requests as R
from tremor.operators import speed as V
from tremor.sources.feeds import load_accelerometer_feed, load_forecast_feed

from .helpers import messages


def feed(spark, lines):
    return load_accelerometer_feed(messages(spark, [("k", ln) for ln in lines]))


def test_feed_lines(spark):
    rows = feed(spark, ["1000 ; a ; 1.0 ; 2.0 ; 3.0", "junk", "2000;b;1E-4;NaN;-3 ; extra",
                        "3000 ; c ; 1 ; 2 ; abc", "4000 ; d ; 1 ; 2 ; 3 ; ;", ""]).orderBy("offset").collect()
    assert [r.valid for r in rows] == [True, False, True, False, True, False]
    assert (rows[0].ms, rows[0].deviceid, rows[0].z) == (1000, "a", 3.0)
    assert rows[2].x == 1e-4 and math.isnan(rows[2].y)


def test_forecast_lines(spark):
    m = messages(spark, [("k", v) for v in ["1000 ; a ; 1.5 ; 2.5", "1000 ; a", "x ; a ; 1", "1000 ; a ; 1 ; ", ""]])
    rows = load_forecast_feed(m).orderBy("offset").collect()
    assert [r.valid for r in rows] == [True, True, False, False, False]
    assert rows[0]["values"] == [1.5, 2.5] and rows[1]["values"] == []


def _recent(spark, zs, start_ms=0):
    lines = [f"{start_ms + 1000 * i} ; dev ; 0 ; 0 ; {z}" for i, z in enumerate(zs)]
    return V.recent_readings(feed(spark, lines), as_of_ms=start_ms + 1000 * len(zs))


def test_trend_example(spark):
    recent = _recent(spark, [2, 4, 5, 4, 5])
    fit = V.fit_trend(recent).first()
    assert fit.n == 5 and math.isclose(fit.slope, 0.6) and math.isclose(fit.intercept, 2.2)
    diag = V.trend_diagnostics(recent).first()
    assert math.isclose(diag.r2, 0.6)
    assert math.isclose(diag.slope_se, 0.282843, rel_tol=1e-5)
    assert math.isclose(diag.intercept_se, 0.938083, rel_tol=1e-5)
    fc = [r.value for r in V.forecast_trend(recent).orderBy("step").collect()]
    assert all(math.isclose(a, b) for a, b in zip(fc, [5.8, 6.4, 7.0, 7.6, 8.2]))


def test_retention_is_strict(spark):
    f = feed(spark, ["80000 ; a ; 0 ; 0 ; 1", "80001 ; a ; 0 ; 0 ; 2", "300000 ; a ; 0 ; 0 ; 3"])
    assert sorted(r.ms for r in V.recent_readings(f, as_of_ms=200000).collect()) == [80001, 300000]


def test_blend_example(spark):
    fc = load_forecast_feed(messages(spark, [("a", "1000 ; a ; 10 ; 20")]))
    latest = B.latest_forecasts(fc)
    recent = V.recent_readings(feed(spark, ["1499 ; a ; 0 ; 0 ; 5", "1500 ; a ; 0 ; 0 ; 5",
                                             "2400 ; a ; 0 ; 0 ; 10"]), as_of_ms=2500)
    got = sorted((r.t, round(r.value, 9)) for r in B.blend_forecasts(latest, recent).collect())
    s1, s2 = dt.datetime(1970, 1, 1, 0, 0, 1), dt.datetime(1970, 1, 1, 0, 0, 2)
    assert got == [(s1, 7.0), (s2, 11.0), (s2, 14.0)]


def test_latest_forecast_is_last_arrived(spark):
    m = messages(spark, [("a", "5000 ; a ; 1", 0, 0), ("a", "1000 ; a ; 2", 1, 10)])
    row = B.latest_forecasts(load_forecast_feed(m)).first()
    assert row.timestamp == 1000 and row["values"] == [2.0]


def test_coverage_labels(spark):
    latest = B.latest_forecasts(load_forecast_feed(messages(spark, [("a", "0 ; a ; 1"), ("b", "0 ; b ; 1")])))
    recent = V.recent_readings(feed(spark, ["100 ; b ; 0 ; 0 ; 1", "100 ; c ; 0 ; 0 ; 1"]), as_of_ms=200)
    got = {r.deviceid: r.coverage for r in B.device_coverage(latest, recent).collect()}
    assert got == {"a": "batch only", "b": "both", "c": "speed only"}




def test_keys_from_requests(spark):
    rows = [(1, "123123123", "", ""), (2, "", "123123123", "iPhone OS"), (3, "", "", ""), (4, " ", "x", "")]
    df = spark.createDataFrame(rows, "request_id long, path_key string, device_id string, device_type string")
    got = {r.request_id: r.key for r in R.derive_message_keys(df).collect()}
    assert got == {1: "123123123", 2: "123123123_iPhone OS", 3: "", 4: " _x"}


def test_expansion_can_start_one_second_later(spark):
    latest = B.latest_forecasts(load_forecast_feed(messages(spark, [("a", "1000 ; a ; 10 ; 20")])))
    first = [r.t for r in B.expand_forecasts(latest).orderBy("step").collect()]
    later = [r.t for r in B.expand_forecasts(latest, first_step=1).orderBy("step").collect()]
    assert [(b - a).total_seconds() for a, b in zip(first, later)] == [1.0, 1.0]
