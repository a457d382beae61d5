"""Kinds of phone activity, learnt from ten-second stretches of acceleration.

A stretch is described by the mean and the spread of its acceleration's size. Spark's
k-means groups the stretches; its seeding and its steps are sums over all of them. What is
learnt is one small row per group, enough to label new stretches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .series import HISTORY_ARRIVAL

STRETCH_SECONDS = 10
FEATURES = ("level", "spread")
#: Runs from different starts; the one with the least distance to its groups is kept.
STARTS = 8
GROUPS_SCHEMA = ("activity int, level double, spread double, level_mean double, level_scale double, "
                 "spread_mean double, spread_scale double")


def stretches(rows: DataFrame, seconds: int = STRETCH_SECONDS) -> DataFrame:
    """(deviceid, start, n, level, spread) of each stretch with at least two readings.

    Copies of a reading count once; readings without three finite numbers don't count.
    """
    size = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    start = F.timestamp_seconds(F.floor(F.unix_seconds("date") / F.lit(seconds)) * seconds)
    each = rows.select("deviceid", start.alias("start"), size.alias("_m"), *HISTORY_ARRIVAL)
    each = each.where(F.abs("_m") < float("inf")).repartition("deviceid", "start")
    return (each.dropDuplicates(["deviceid", "start", *HISTORY_ARRIVAL]).groupBy("deviceid", "start")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_m").alias("level"), F.stddev_pop("_m").alias("spread"))
            .where("n >= 2"))


def _scaled(name: str, mean: Column, scale: Column) -> Column:
    """A feature around its mean in units of its deviation; 0 if it never varies."""
    return F.coalesce(F.try_divide(F.col(name) - mean, scale), F.lit(0.0))


def learn_groups(found: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """The groups of ``stretches``: number, centre in scaled features, and the scales.

    They are numbered by the mean spread of their stretches. There are fewer than ``k`` if
    there are fewer different stretches, and none without stretches. ``found`` is read
    once per step, so pass a stored or persisted table.
    """
    spark = found.sparkSession
    facts = found.agg(*[f(c).alias(f"{c}_{name}") for c in FEATURES
                        for name, f in (("mean", F.avg), ("scale", F.stddev_pop))]).first().asDict()
    if facts["level_mean"] is None:
        return spark.createDataFrame([], GROUPS_SCHEMA)
    scaled = found.select("spread", *[
        _scaled(c, F.lit(facts[f"{c}_mean"]), F.lit(facts[f"{c}_scale"])).alias(f"_{c}") for c in FEATURES])
    points = VectorAssembler(inputCols=["_level", "_spread"], outputCol="features").transform(scaled).persist()
    try:
        k = min(k, points.select("_level", "_spread").distinct().limit(k).count())
        centres = _centres(points, k, seed) if k > 1 else [(0.0, 0.0)]
    finally:
        points.unpersist()
    return spark.createDataFrame([(i, *map(float, centre), *facts.values())
                                  for i, centre in enumerate(centres)], GROUPS_SCHEMA)


def _centres(points: DataFrame, k: int, seed: int) -> list:
    """The centres of the best of several runs, by the mean spread of their points."""
    # As many seeding steps as groups: each finds a further point as long as there are any.
    runs = (KMeans(k=k, seed=seed + i, initSteps=k, maxIter=200, tol=1e-6).fit(points) for i in range(STARTS))
    best = min(runs, key=lambda model: model.summary.trainingCost)
    members = best.transform(points).groupBy("prediction").agg(F.avg("spread").alias("s")).orderBy("s").collect()
    return [best.clusterCenters()[row.prediction] for row in members]


def label(found: DataFrame, groups: DataFrame) -> DataFrame:
    """``found`` with ``activity``, the number of the nearest of the learnt groups."""
    def distance(group) -> Column:
        return reduce(lambda a, b: a + b, [F.pow(_scaled(c, F.lit(group[f"{c}_mean"]), F.lit(group[f"{c}_scale"]))
                                                 - F.lit(group[c]), F.lit(2)) for c in FEATURES])

    near = [F.struct(distance(g).alias("d"), F.lit(g.activity).alias("activity")) for g in groups.collect()]
    nearest = F.array_min(F.array(*near))["activity"] if near else F.lit(None).cast("int")
    return found.withColumn("activity", nearest)
