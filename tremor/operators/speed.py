"""Speed layer: the recent-readings buffer and its linear trend per device.

The buffer keeps each device's feed readings of the last two minutes; the
trend regresses z on the arrival position 1..n (record time, partition,
offset). Positions come from ``ranking.positions`` in one-minute pieces, and
the regression uses Spark's regression aggregates, so a busy device is never
gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import positions

RETENTION_MS = 120_000
TREND_HORIZON = 5
# Default evaluation time of the speed layer (epoch ms), end of the sample span.
DEFAULT_AS_OF_MS = 1773482400000


def recent_readings(feed: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                    retention_ms: int = RETENTION_MS) -> DataFrame:
    """Valid feed rows with ms > as_of - retention (strict); no upper bound and
    no de-duplication. Columns: partition, offset, deviceid, ms, z, timestamp."""
    return (feed.where(F.col("valid") & (F.col("ms") > F.lit(as_of_ms - retention_ms)))
            .select("partition", "offset", "deviceid", "ms", "z", "timestamp"))


def with_positions(recent: DataFrame) -> DataFrame:
    order = [F.col("timestamp"), F.col("partition"), F.col("offset")]
    return positions(recent, ["deviceid"], order,
                     F.date_trunc("minute", "timestamp"), name="x")


def trend_stats(recent: DataFrame) -> DataFrame:
    """Per device: n, slope, intercept, centred sums, mean position, last ms."""
    p = with_positions(recent)
    x, y = F.col("x").cast("double"), F.col("z")
    return p.groupBy("deviceid").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"), F.regr_avgx(y, x).alias("mean_x"),
        F.max("ms").alias("last_ms"))


def fit_trend(recent: DataFrame) -> DataFrame:
    """(deviceid, n, slope, intercept) for devices with at least two readings."""
    return trend_stats(recent).where(F.col("n") >= 2).select("deviceid", "n", "slope", "intercept")


def trend_diagnostics(recent: DataFrame) -> DataFrame:
    """(deviceid, r2, slope_se, intercept_se, summary) of each trend line.

    RSS = max(0, Syy - Sxy²/Sxx); r2 = 1 - RSS/Syy (NULL when Syy = 0);
    s² = RSS/(n-2); the standard errors are NULL when n = 2.
    """
    st = trend_stats(recent).where(F.col("n") >= 2)
    n = F.col("n").cast("double")
    rss = F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
    s2 = F.when(F.col("n") > 2, F.col("_rss") / (n - 2))
    out = st.withColumn("_rss", rss).select(
        "deviceid", "n", "slope", "intercept",
        F.when(F.col("syy") != 0, 1 - F.col("_rss") / F.col("syy")).alias("r2"),
        F.sqrt(s2 / F.col("sxx")).alias("slope_se"),
        F.sqrt(s2 / n + F.col("mean_x") * F.col("mean_x") * s2 / F.col("sxx")).alias("intercept_se"))
    summary = F.format_string(
        "n=%d slope=%.6f (se %s) intercept=%.6f (se %s) r2=%s",
        F.col("n"), F.col("slope"),
        F.coalesce(F.format_string("%.6f", "slope_se"), F.lit("n/a")),
        F.col("intercept"),
        F.coalesce(F.format_string("%.6f", "intercept_se"), F.lit("n/a")),
        F.coalesce(F.format_string("%.4f", "r2"), F.lit("n/a")))
    return out.select("deviceid", "r2", "slope_se", "intercept_se", summary.alias("summary"))


def trend_rows(stats: DataFrame, horizon: int = TREND_HORIZON) -> DataFrame:
    """(deviceid, step, t, value) from trend statistics of devices with n >= 2."""
    st = stats.where(F.col("n") >= 2)
    h = F.col("step")
    return (st.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
            .select("deviceid", h.cast("int").alias("step"),
                    F.timestamp_millis(F.col("last_ms") + F.lit(1000) * h).alias("t"),
                    (F.col("intercept") + F.col("slope") * (F.col("n") + h)).alias("value")))


def forecast_trend(recent: DataFrame, horizon: int = TREND_HORIZON) -> DataFrame:
    """(deviceid, step, t, value): intercept + slope*(n + h) at last ms + h seconds."""
    return trend_rows(trend_stats(recent), horizon)


def pack_recent_series(recent: DataFrame) -> DataFrame:
    """(timestamp, deviceid, values): earliest ms and z values in arrival order.

    The buffer is bounded by the retention, so one device's array stays small.
    """
    item = F.struct("timestamp", "partition", "offset", "z")
    return recent.groupBy("deviceid").agg(
        F.min("ms").alias("timestamp"),
        F.transform(F.sort_array(F.collect_list(item)), lambda e: e["z"]).alias("values")
    ).select("timestamp", "deviceid", "values")
