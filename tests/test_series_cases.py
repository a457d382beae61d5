"""Per-second means, grid, interpolation and the ARIMA fit on small series."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from tremor.operators import series as S

T0 = dt.datetime(2026, 3, 14, 8, 0, 0)


def obs_frame(spark, series: dict[str, list]):
    """series: device -> values per consecutive second (None = no observation)."""
    rows = [(d, T0 + dt.timedelta(seconds=i), float(v)) for d, vals in series.items()
            for i, v in enumerate(vals) if v is not None]
    return spark.createDataFrame(rows, "deviceid string, t timestamp, value double")


def test_mean_per_second_truncates(spark):
    rows = [("d", T0 + dt.timedelta(milliseconds=ms), z, 0, i, 0)
            for i, (ms, z) in enumerate([(0, 1.0), (999, 3.0), (1000, 5.0)])]
    rows.append(rows[0])  # a stored copy counts once
    df = spark.createDataFrame(rows, "deviceid string, date timestamp, z double, "
                                     "arrival_partition int, arrival_offset bigint, arrival_pos int")
    got = sorted((r.t, r.value) for r in S.downsample_mean(df).collect())
    assert got == [(T0, 2.0), (T0 + dt.timedelta(seconds=1), 5.0)]


def _by_second(df):
    return [r.value for r in df.orderBy("t").collect()]


def test_interpolate_and_trim(spark):
    obs = obs_frame(spark, {"a": [None, 1, None, None, 4, None], "b": [0, None, None, None, None, 5]})
    assert _by_second(S.interpolate_linear(obs).where("deviceid = 'a'")) == [None, 1.0, 2.0, 3.0, 4.0, None]
    assert _by_second(S.align_to_grid(obs).where("deviceid = 'a'")) == [None, 1.0, None, None, 4.0, None]
    assert _by_second(S.trim_series(obs).where("deviceid = 'a'")) == [1.0, 2.0, 3.0, 4.0]


def test_neighbours_do_not_depend_on_bucket_size(spark):
    rng = random.Random(7)
    vals = [rng.random() if rng.random() < 0.3 else None for _ in range(400)]
    vals[0] = 0.5
    obs = obs_frame(spark, {"a": vals, "b": vals[::-1]})
    small = sorted(tuple(r) for r in S.interpolate_linear(obs, bucket_seconds=7).collect())
    big = sorted(tuple(r) for r in S.interpolate_linear(obs, bucket_seconds=3600).collect())
    assert small == big
