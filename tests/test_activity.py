"""Activity groups against plain k-means runs from random starts."""

from __future__ import annotations

import numpy as np

from tremor.operators import activity
from tremor.plans.history import activity_clusters

from .conftest import data_dir
from .test_series_cases import T0


def plain_cost(points, k, rng):
    """The summed squared distance that one run of Lloyd's steps ends with."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(100):
        near = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[near == j].mean(0) if (near == j).any() else centres[j] for j in range(k)])
    return ((points[:, None] - centres) ** 2).sum(2).min(1).sum()


def test_groups_are_as_tight_as_the_best_of_many_runs(spark, scratch_dir):
    root = f"{scratch_dir}/activity"
    got = activity_clusters(spark, data_dir("sf0.01"), root=root).toPandas()
    points = got[["level", "spread"]].to_numpy()
    points = (points - points.mean(0)) / points.std(0)
    groups = got["activity"].to_numpy()
    means = np.array([points[groups == j].mean(0) for j in range(4)])
    cost = ((points - means[groups]) ** 2).sum()
    rng = np.random.default_rng(3)
    assert cost <= 1.1 * min(plain_cost(points, 4, rng) for _ in range(20))
    assert (((points[:, None] - means) ** 2).sum(2).argmin(1) != groups).mean() <= 0.01
    assert list(got.groupby("activity")["spread"].mean()) == sorted(got.groupby("activity")["spread"].mean())
    again = activity.label(spark.read.parquet(f"{root}/stretches"), spark.read.parquet(f"{root}/groups"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, spark.createDataFrame(got).collect()))


def test_stretches_of_odd_rows(spark):
    rows = [("d", T0, 3.0, 4.0, 0.0, 0, 0, 0)] * 2 + [
        ("d", T0, 0.0, 0.0, 1.0, 0, 0, 1), ("d", T0, None, 0.0, 1.0, 0, 0, 2),
        ("d", T0, float("nan"), 0.0, 1.0, 0, 0, 3), ("alone", T0, 1.0, 1.0, 1.0, 0, 1, 0)]
    table = spark.createDataFrame(rows, "deviceid string, date timestamp, x double, y double, z double, "
                                        "arrival_partition int, arrival_offset bigint, arrival_pos int")
    found = activity.stretches(table)
    assert [tuple(r) for r in found.collect()] == [("d", T0, 2, 3.0, 2.0)]
    assert [r.activity for r in activity.label(found, activity.learn_groups(found)).collect()] == [0]
    few = spark.createDataFrame([("d", T0, 2, 1.0, s) for s in (0.5, 0.5, 0.1)], found.schema)
    assert [r.activity for r in activity.label(few, activity.learn_groups(few)).collect()] == [1, 1, 0]
    none = found.limit(0)
    assert activity.label(none, activity.learn_groups(none)).collect() == []
