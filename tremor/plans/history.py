"""Batch-layer jobs over the stored accelerometer table ``accel_history``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity
from ..operators import arima as A
from ..operators import series as S
from ..operators.choice import compare_forecasters
from ..session import new_run_dir
from ..sinks.topics import (DUMP_TOPIC, FORECAST_TOPIC, forecast_lines, second_mean_lines,
                            write_topic)
from ..sources.feeds import load_forecast_feed
from ..sources.tables import read_table, scan_sensor_table as scan

HISTORY = "accel_history"


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored accelerometer table."""
    return read_table(spark, tables_dir, HISTORY)


def second_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed seconds (deviceid, t, value, n): mean z, each arrival once."""
    return S.second_means(history(spark, tables_dir))


def scan_sensor_table(spark: SparkSession, tables_dir: str, device: str | None = None) -> DataFrame:
    """Every stored accelerometer row, optionally of one device."""
    return scan(history(spark, tables_dir), device)


def downsample_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean z per device and calendar second."""
    return S.downsample_mean(history(spark, tables_dir))


def time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest whole second over all devices."""
    return S.time_bounds(history(spark, tables_dir))


def _obs(spark, tables_dir):
    return second_means(spark, tables_dir).select("deviceid", "t", "value")


def align_to_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device on the shared one-second grid, gaps NULL."""
    return S.align_to_grid(_obs(spark, tables_dir))


def interpolate_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid with inner gaps filled on straight lines."""
    return S.interpolate_linear(_obs(spark, tables_dir))


def trim_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's dense series from its first to its last observed second."""
    return S.trim_series(_obs(spark, tables_dir))


def fit_arima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA(1,1,0) with intercept per device by conditional least squares."""
    return A.fit_arima(_obs(spark, tables_dir))


def fit_arima_css(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA(1,1,0) per device by iterative minimisation of the conditional sum of squares."""
    return A.fit_arima_css(_obs(spark, tables_dir))


def batch_forecast(spark: SparkSession, tables_dir: str, horizon: int = A.HORIZON) -> DataFrame:
    """ARIMA(1,1,0) forecasts of each device's next ``horizon`` seconds of z."""
    return A.forecast_arima(_obs(spark, tables_dir), horizon)


def publish_batch_forecast(spark: SparkSession, tables_dir: str, target: str,
                           batch_id: int | None = None) -> int:
    """Fit and publish ``ms ; device ; v1 ; ...`` lines; returns the number sent.

    Empty input publishes nothing.
    """
    forecasts = batch_forecast(spark, tables_dir).persist()
    try:
        n = forecasts.count()
        if n:
            write_topic(forecast_lines(forecasts), target, FORECAST_TOPIC, batch_id)
        return n
    finally:
        forecasts.unpersist()


Forecaster = Callable[[DataFrame], DataFrame]


def last_value_forecaster(horizon: int = A.HORIZON) -> Forecaster:
    """Repeat each device's last value ``horizon`` times."""
    def run(dense: DataFrame) -> DataFrame:
        return dense.groupBy("deviceid").agg(
            F.array_repeat(F.max_by("value", "t"), horizon).alias("values"))
    return run


def pandas_forecaster(fn: Callable, horizon: int = A.HORIZON) -> Forecaster:
    """Adapter for a per-series Python model ``fn(values: np.ndarray, horizon) -> list``.

    Runs through ``applyInPandas``, one device's dense series per call: the
    slow path, for models Spark cannot express.
    """
    import pandas as pd

    def per_device(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        vals = [float(v) for v in fn(pdf["value"].to_numpy(), horizon)]
        return pd.DataFrame({"deviceid": [pdf["deviceid"].iloc[0]], "values": [vals]})

    def run(dense: DataFrame) -> DataFrame:
        return dense.groupBy("deviceid").applyInPandas(per_device, "deviceid string, values array<double>")
    return run


def forecast_with(spark: SparkSession, tables_dir: str,
                  forecaster: Forecaster | None = None) -> DataFrame:
    """Run a forecaster over each device's dense series; the built-in one is ARIMA.

    Output (timestamp, deviceid, values), timestamp being the epoch ms of the
    latest second over all devices.
    """
    if forecaster is None:
        return batch_forecast(spark, tables_dir).select("timestamp", "deviceid", "values")
    obs = _obs(spark, tables_dir)
    stamp = obs.agg(F.unix_millis(F.max("t"))).scalar()
    out = forecaster(S.trim_series(obs))
    return out.select(stamp.alias("timestamp"), "deviceid", "values")


def forecast_with_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """forecast_with using the forecaster that repeats each device's last value."""
    return forecast_with(spark, tables_dir, last_value_forecaster())


def export_second_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the per-second means as delimited text records with a header record to the
    dump topic; the records."""
    lines = second_mean_lines(second_means(spark, tables_dir))
    write_topic(lines, f"{new_run_dir(spark, 'second-means')}/topics", DUMP_TOPIC)
    return lines


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each published forecast line against the per-second means stored later.

    (partition, offset, deviceid, n_values, n_matched, mae, bias); the join is
    on (deviceid, second), so a busy device is spread over its seconds.
    """
    lines = (load_forecast_feed(read_table(spark, tables_dir, "forecast_feed"))
             .where("valid").dropDuplicates(["partition", "offset"]))
    vals = lines.select("partition", "offset", "deviceid", "timestamp",
                        F.size("values").alias("n_values"),
                        F.posexplode_outer("values").alias("i", "v"))
    vals = vals.withColumn("t", F.timestamp_millis(F.col("timestamp") + F.lit(1000) * F.col("i")))
    means = second_means(spark, tables_dir).select("deviceid", "t", F.col("value").alias("actual"))
    j = vals.join(means, ["deviceid", "t"], "left")
    hit = F.col("i").isNotNull() & ~F.isnan("v") & F.col("actual").isNotNull()
    err = F.col("v") - F.col("actual")
    return (j.groupBy("partition", "offset", "deviceid", "n_values")
            .agg(F.sum(F.when(hit, 1).otherwise(0)).cast("int").alias("n_matched"),
                 F.avg(F.when(hit, F.abs(err))).alias("mae"),
                 F.avg(F.when(hit, err)).alias("bias"))
            .select("partition", "offset", "deviceid", F.col("n_values").cast("int").alias("n_values"),
                    "n_matched", "mae", "bias"))


# DuckDB statements of what the batch-layer jobs return, over a view named
# accel_history; tests compare the jobs with them.
SECOND_MEANS_SQL = """
WITH h AS (
  SELECT * FROM accel_history
  QUALIFY row_number() OVER (PARTITION BY arrival_partition, arrival_offset, arrival_pos) = 1
), m AS (SELECT deviceid, date_trunc('second', date) AS t, avg(z) AS value FROM h GROUP BY 1, 2)
"""

DOWNSAMPLE_MEAN_SQL = SECOND_MEANS_SQL + "SELECT deviceid, t, value FROM m"

TIME_BOUNDS_SQL = """
SELECT min(date_trunc('second', date)) AS first, max(date_trunc('second', date)) AS last
FROM accel_history
"""

_GRID = """
, b AS (SELECT min(t) AS f, max(t) AS l FROM m)
, g AS (SELECT d.deviceid, unnest(generate_series(b.f, b.l, INTERVAL 1 SECOND)) AS t
        FROM (SELECT DISTINCT deviceid FROM m) d, b)
, a AS (SELECT g.deviceid, g.t, m.value FROM g LEFT JOIN m USING (deviceid, t))
"""

ALIGN_TO_GRID_SQL = SECOND_MEANS_SQL + _GRID + "SELECT deviceid, t, value FROM a"

_INTERPOLATED = _GRID + """
, w AS (
  SELECT *,
    max(CASE WHEN value IS NOT NULL THEN t END) OVER (
      PARTITION BY deviceid ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t0,
    min(CASE WHEN value IS NOT NULL THEN t END) OVER (
      PARTITION BY deviceid ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS t1
  FROM a)
, i AS (
  SELECT w.deviceid, w.t,
    CASE WHEN w.value IS NOT NULL THEN w.value
         WHEN w.t0 IS NOT NULL AND w.t1 IS NOT NULL
         THEN m0.value + (m1.value - m0.value) * (epoch(w.t) - epoch(w.t0)) / (epoch(w.t1) - epoch(w.t0))
    END AS value
  FROM w LEFT JOIN m m0 ON m0.deviceid = w.deviceid AND m0.t = w.t0
         LEFT JOIN m m1 ON m1.deviceid = w.deviceid AND m1.t = w.t1)
"""

INTERPOLATE_LINEAR_SQL = SECOND_MEANS_SQL + _INTERPOLATED + "SELECT deviceid, t, value FROM i"

TRIM_SERIES_SQL = SECOND_MEANS_SQL + _INTERPOLATED + """
SELECT deviceid, t, value FROM i WHERE value IS NOT NULL AND NOT isnan(value)
"""

_FIT_CTES = _INTERPOLATED + """
, tr AS (SELECT * FROM i WHERE value IS NOT NULL AND NOT isnan(value))
, d1 AS (SELECT *, value - lag(value) OVER (PARTITION BY deviceid ORDER BY t) AS d FROM tr)
, d2 AS (SELECT *, lag(d) OVER (PARTITION BY deviceid ORDER BY t) AS dp FROM d1)
, agg AS (
  SELECT deviceid, regr_count(d, dp)::BIGINT AS n_pairs, regr_intercept(d, dp) AS c,
         regr_slope(d, dp) AS phi, regr_sxx(d, dp) AS sxx,
         sum(CASE WHEN d IS NOT NULL AND dp IS NOT NULL THEN dp * dp END) AS sxx_plain,
         arg_max(value, t) AS last_value, arg_max(d, t) AS last_diff
  FROM d2 GROUP BY 1)
, f AS (SELECT *, coalesce(n_pairs >= 3 AND sxx > 1e-20 * sxx_plain, false) AS fitted FROM agg)
, fit AS (
  SELECT deviceid, n_pairs, CASE WHEN fitted THEN c END AS c, CASE WHEN fitted THEN phi END AS phi,
         last_value, last_diff, fitted
  FROM f)
"""

FIT_ARIMA_SQL = SECOND_MEANS_SQL + _FIT_CTES + "SELECT * FROM fit"

SCAN_SENSOR_TABLE_SQL = """
SELECT deviceid, date, x, y, z, arrival_partition AS partition, arrival_offset AS "offset",
       arrival_pos AS pos
FROM accel_history
"""

_RECURRENCE = """
, rec AS (
  SELECT deviceid, 0 AS h, last_value AS y, last_diff AS d, c, phi, []::DOUBLE[] AS vals
  FROM fit WHERE fitted
  UNION ALL
  SELECT deviceid, h + 1, y + (c + phi * d), c + phi * d, c, phi, list_append(vals, y + (c + phi * d))
  FROM rec WHERE h < 30)
"""

BATCH_FORECAST_SQL = SECOND_MEANS_SQL.replace("WITH", "WITH RECURSIVE", 1) + _FIT_CTES + _RECURRENCE + """
, stamp AS (SELECT epoch_ms(max(t)) AS timestamp FROM m)
SELECT stamp.timestamp, deviceid, vals AS "values", true AS fitted FROM rec, stamp WHERE h = 30
UNION ALL
SELECT stamp.timestamp, deviceid, [0.0], false FROM fit, stamp WHERE NOT fitted
"""

FORECAST_WITH_SQL = SECOND_MEANS_SQL + _INTERPOLATED + """
, tr AS (SELECT * FROM i WHERE value IS NOT NULL AND NOT isnan(value))
SELECT (SELECT epoch_ms(max(t)) FROM m) AS timestamp, deviceid,
       list_transform(range(30), lambda k: arg_max_value) AS "values"
FROM (SELECT deviceid, arg_max(value, t) AS arg_max_value FROM tr GROUP BY 1)
"""

FIT_ARIMA_CSS_SQL = SECOND_MEANS_SQL + _INTERPOLATED + """
, tr AS (SELECT * FROM i WHERE value IS NOT NULL AND NOT isnan(value))
, d1 AS (SELECT *, value - lag(value) OVER (PARTITION BY deviceid ORDER BY t) AS d FROM tr)
, d2 AS (SELECT *, lag(d) OVER (PARTITION BY deviceid ORDER BY t) AS dp FROM d1)
, pairs AS (SELECT deviceid, dp AS x, d AS y FROM d2 WHERE d IS NOT NULL AND dp IS NOT NULL)
, agg AS (SELECT deviceid, count(*)::BIGINT AS n_pairs, regr_intercept(y, x) AS c, regr_slope(y, x) AS phi,
                 regr_sxx(y, x) AS sxx, sum(x * x) AS sxx_plain FROM pairs GROUP BY 1)
, ok AS (SELECT * FROM agg WHERE n_pairs >= 3 AND sxx > 1e-20 * sxx_plain)
SELECT ok.deviceid, ok.n_pairs, ok.c, ok.phi, sum((p.y - ok.c - ok.phi * p.x) ^ 2) AS sse
FROM ok JOIN pairs p USING (deviceid) GROUP BY ALL
"""

FORECAST_BACKTEST_SQL = """
WITH h AS (
  SELECT * FROM accel_history
  QUALIFY row_number() OVER (PARTITION BY arrival_partition, arrival_offset, arrival_pos) = 1)
, m AS (SELECT deviceid, date_trunc('second', date) AS t, avg(z) AS actual FROM h GROUP BY 1, 2)
, g AS (SELECT partition, "offset", list_transform(string_split(regexp_replace(value, ';+$', ''), ';'),
                                                   lambda x: trim(x)) AS fs
        FROM forecast_feed QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1)
, v AS (SELECT partition, "offset", fs[1]::BIGINT AS ms, fs[2] AS deviceid,
               list_transform(fs[3:], lambda x: x::DOUBLE) AS vals
        FROM g
        WHERE coalesce(len(fs) >= 2 AND regexp_full_match(fs[1], '[+-]?[0-9]+')
              AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL
              AND coalesce(list_bool_and(list_transform(fs[3:], lambda x: regexp_full_match(x,
                  '[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)'))), true), false))
, e AS (SELECT partition, "offset", deviceid, len(vals) AS n_values, i, vals[i + 1] AS val,
               make_timestamp((ms + 1000 * i) * 1000) AS t
        FROM (SELECT *, unnest(range(len(vals)::BIGINT)) AS i FROM v))
, j AS (SELECT e.*, m.actual, (NOT isnan(val) AND m.actual IS NOT NULL) AS hit
        FROM e LEFT JOIN m ON m.deviceid = e.deviceid AND m.t = e.t)
SELECT partition, "offset", deviceid, n_values::INT AS n_values, sum(hit::INT)::INT AS n_matched,
       avg(CASE WHEN hit THEN abs(val - actual) END) AS mae, avg(CASE WHEN hit THEN val - actual END) AS bias
FROM j GROUP BY partition, "offset", deviceid, n_values
UNION ALL
SELECT partition, "offset", deviceid, 0, 0, NULL, NULL FROM v WHERE len(vals) = 0
"""


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recording sessions per device in the stored accelerometer table."""
    return S.device_sessions(_obs(spark, tables_dir))


DEVICE_SESSIONS_SQL = SECOND_MEANS_SQL + """
, o AS (SELECT deviceid, epoch(t)::BIGINT AS s,
               lag(epoch(t)::BIGINT) OVER (PARTITION BY deviceid ORDER BY t) AS prev_s FROM m)
, k AS (SELECT *, CASE WHEN prev_s IS NULL OR s - prev_s > 120 THEN 1 ELSE 0 END AS start FROM o)
, sess AS (SELECT *, sum(start) OVER (PARTITION BY deviceid ORDER BY s) AS sid FROM k)
, per AS (SELECT deviceid, sid, max(s) - min(s) + 1 AS len FROM sess GROUP BY 1, 2)
SELECT p.deviceid, count(*) AS sessions, make_timestamp(min(o2.first_s) * 1000000) AS first,
       make_timestamp(max(o2.last_s) * 1000000) AS last, sum(len)::BIGINT AS active_seconds,
       max(o2.n)::BIGINT AS observed_seconds
FROM per p JOIN (SELECT deviceid, min(s) AS first_s, max(s) AS last_s, count(*) AS n FROM o GROUP BY 1) o2
  USING (deviceid)
GROUP BY p.deviceid
"""


def choose_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of three forecasters (ARIMA, last value, trend line) on each device's last half
    minute, which they have not seen, to choose the one to publish."""
    return compare_forecasters(_obs(spark, tables_dir))


CHOOSE_FORECASTER_SQL = (
    SECOND_MEANS_SQL.replace("WITH", "WITH RECURSIVE", 1).replace(", m AS", ", seen AS") + """
, m AS (SELECT deviceid, t, value FROM seen
        QUALIFY t <= max(t) OVER (PARTITION BY deviceid) - INTERVAL 30 SECOND)
""" + _FIT_CTES.replace("1e-20", "1e-12") + _RECURRENCE + """
, e AS (SELECT deviceid, max(t) AS t, arg_max(value, t) AS v FROM m GROUP BY 1)
, line AS (SELECT m.deviceid, regr_slope(value, epoch(m.t) - epoch(e.t)) AS b,
                  regr_intercept(value, epoch(m.t) - epoch(e.t)) AS a, count(*) AS n
           FROM m JOIN e USING (deviceid) WHERE m.t > e.t - INTERVAL 120 SECOND GROUP BY 1)
, held AS (SELECT seen.deviceid, (epoch(seen.t) - epoch(e.t))::BIGINT AS i, seen.value
           FROM seen JOIN e ON seen.deviceid = e.deviceid AND seen.t > e.t
                                AND seen.t <= e.t + INTERVAL 30 SECOND)
, errors AS (
  SELECT e.deviceid, f.forecaster, held.value,
         CASE f.forecaster WHEN 'arima' THEN rec.vals[held.i] WHEN 'last' THEN e.v
              ELSE CASE WHEN line.n > 1 THEN line.a + line.b * held.i END END - held.value AS miss
  FROM e CROSS JOIN (SELECT unnest(['arima', 'last', 'trend']) AS forecaster) f
  LEFT JOIN held USING (deviceid) LEFT JOIN line USING (deviceid)
  LEFT JOIN rec ON rec.deviceid = e.deviceid AND rec.h = 30)
SELECT deviceid, forecaster, count(value)::INT AS n,
       avg(CASE WHEN abs(miss) < 1e-9 THEN 0 ELSE abs(miss) END) AS mae,
       avg(CASE WHEN abs(miss) < 1e-9 THEN 0 ELSE miss END) AS bias
FROM errors GROUP BY 1, 2
""")


def activity_clusters(spark: SparkSession, tables_dir: str, k: int = 4,
                      root: str | None = None) -> DataFrame:
    """Ten-second stretches of the accelerometer table, each with its kind of activity, from
    lying still (0) to shaking. The learnt groups are saved below ``root`` (default: a new
    folder) as ``groups``, for ``operators.activity.label`` to label new stretches."""
    root = root or new_run_dir(spark, "activity")
    activity.stretches(history(spark, tables_dir)).write.parquet(f"{root}/stretches")
    found = spark.read.parquet(f"{root}/stretches")
    activity.learn_groups(found, k).write.parquet(f"{root}/groups")
    return activity.label(found, spark.read.parquet(f"{root}/groups"))
