"""Properties: results do not depend on partitioning; the feed parsers agree
with a plain-Python reading of the line format on random lines; the trend
agrees with NumPy."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from tremor.operators import speed as V
from tremor.plans import history, ingest
from tremor.sources.feeds import load_accelerometer_feed, load_forecast_feed

from .compare import assert_same_rows
from .conftest import data_dir
from .helpers import messages


def test_results_do_not_depend_on_partition_count(spark):
    d = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = {}
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out[n] = (ingest.accelerometer_second_means(spark, d).collect(),
                      history.trim_series(spark, d).collect(),
                      history.fit_arima(spark, d).collect())
        for a, b in zip(out["3"], out["17"]):
            assert_same_rows(a, b, rel=1e-12, abs_=1e-12)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


INT = re.compile(r"[+-]?[0-9]+")
DBL = re.compile(r"[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)")


def py_fields(line):
    return [f.strip(" ") for f in re.sub(";+$", "", line).split(";")]


def py_accel(line):
    f = py_fields(line)
    if len(f) < 5 or not INT.fullmatch(f[0]) or not all(DBL.fullmatch(x) for x in f[2:5]):
        return (False, None, None, None, None, None)
    ms = int(f[0])
    if not -2**63 <= ms < 2**63:
        return (False, None, None, None, None, None)
    return (True, ms, f[1], float(f[2]), float(f[3]), float(f[4]))


def py_forecast(line):
    f = py_fields(line)
    if len(f) < 2 or not INT.fullmatch(f[0]) or not all(DBL.fullmatch(x) for x in f[2:]):
        return (False, None, None, None)
    if not -2**63 <= int(f[0]) < 2**63:
        return (False, None, None, None)
    return (True, int(f[0]), f[1], [float(x) for x in f[2:]])


def random_line(rng):
    # Made-up feed lines mixing good and broken fields.
    pieces = ["1000", "-5", "+7", "12a", "", " ", "dev A", "1.5", "-2E-3", ".5", "3.", "NaN", "Infinity",
              "abc", "1e", "0x10", "  4.25  ", "99999999999999999999"]
    n = rng.randint(0, 7)
    sep = rng.choice([";", " ; ", "; ", " ;"])
    line = sep.join(rng.choice(pieces) for _ in range(n))
    return line + rng.choice(["", ";", " ; ;", ";;", " "])


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def test_feed_parsers_agree_with_python(spark):
    rng = random.Random(5)
    lines = [random_line(rng) for _ in range(600)]
    m = messages(spark, [("k", ln) for ln in lines])
    acc = {r.offset: (r.valid, r.ms, r.deviceid, r.x, r.y, r.z) for r in load_accelerometer_feed(m).collect()}
    fc = {r.offset: (r.valid, r.timestamp, r.deviceid, r["values"]) for r in load_forecast_feed(m).collect()}
    for i, ln in enumerate(lines):
        assert all(_same(a, b) for a, b in zip(acc[i], py_accel(ln))), (ln, acc[i], py_accel(ln))
        assert all(_same(a, b) for a, b in zip(fc[i], py_forecast(ln))), (ln, fc[i], py_forecast(ln))


def test_trend_matches_numpy(spark):
    rng = np.random.default_rng(9)
    lines, want = [], {}
    for dev in range(5):
        z = rng.normal(size=rng.integers(2, 40))
        lines += [f"{1000 * i} ; d{dev} ; 0 ; 0 ; {float(v)!r}" for i, v in enumerate(z)]
        slope, intercept = np.polyfit(np.arange(1, len(z) + 1), z, 1)
        want[f"d{dev}"] = (len(z), slope, intercept)
    feed = load_accelerometer_feed(messages(spark, [("k", ln) for ln in lines]))
    got = {r.deviceid: (r.n, r.slope, r.intercept) for r in V.fit_trend(V.recent_readings(feed, 100_000)).collect()}
    for dev, (n, slope, intercept) in want.items():
        assert got[dev][0] == n
        assert math.isclose(got[dev][1], slope, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[dev][2], intercept, rel_tol=1e-9, abs_tol=1e-12)
