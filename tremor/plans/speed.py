"""Speed-layer jobs over the accelerometer feed and the forecast feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import blend as B
from ..operators import speed as V
from ..sources.feeds import load_accelerometer_feed as load_accel
from ..sources.feeds import load_forecast_feed as load_forecasts
from ..sources.tables import read_table

AS_OF = V.DEFAULT_AS_OF_MS
_RECENT = ["partition", "offset", "deviceid", "ms", "z"]


def accelerometer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accelerometer feed parsed, with each record's own time."""
    return load_accel(read_table(spark, tables_dir, "accel_feed"))


def load_accelerometer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accelerometer feed parsed into typed rows, bad lines marked invalid."""
    return accelerometer_feed(spark, tables_dir).drop("timestamp")


def load_forecast_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast feed parsed into forecast rows, bad lines marked invalid."""
    return load_forecasts(read_table(spark, tables_dir, "forecast_feed")).drop("arrived")


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's last arrived forecast."""
    return B.latest_forecasts(load_forecasts(read_table(spark, tables_dir, "forecast_feed")))


def recent(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """Feed readings of the two minutes before as_of, with their record time."""
    return V.recent_readings(accelerometer_feed(spark, tables_dir), as_of_ms)


def latest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's last arrived forecast, whatever its timestamp."""
    return latest(spark, tables_dir)


def recent_readings(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """Feed readings of the two minutes before as_of."""
    return recent(spark, tables_dir, as_of_ms).select(*_RECENT)


def fit_trend(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """Least-squares line of z on arrival position per device."""
    return V.fit_trend(recent(spark, tables_dir, as_of_ms))


def trend_diagnostics(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """Goodness of fit and standard errors of each trend line."""
    return V.trend_diagnostics(recent(spark, tables_dir, as_of_ms))


def forecast_trend(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """Each device's next five seconds from its trend line."""
    return V.forecast_trend(recent(spark, tables_dir, as_of_ms))


def pack_recent_series(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """Each device's recent z values in arrival order as one row."""
    return V.pack_recent_series(recent(spark, tables_dir, as_of_ms))


def expand_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per batch forecast value and second."""
    return B.expand_forecasts(latest(spark, tables_dir))


def device_coverage(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """Which layers know each device."""
    return B.device_coverage(latest(spark, tables_dir), recent(spark, tables_dir, as_of_ms))


def blend_forecasts(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """0.4 batch plus 0.6 speed for values and readings in the same second."""
    return B.blend_forecasts(latest(spark, tables_dir), recent(spark, tables_dir, as_of_ms))


def combined_forecast(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """Blend where both layers know a device, else whichever layer has it."""
    return B.combined_forecast(latest(spark, tables_dir), recent(spark, tables_dir, as_of_ms))


def prediction_overview(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF) -> DataFrame:
    """Batch forecasts, trend forecasts and recent readings in one result."""
    return B.prediction_overview(latest(spark, tables_dir), recent(spark, tables_dir, as_of_ms))


# DuckDB statements of what the speed-layer jobs return, over views named
# accel_feed and forecast_feed; tests compare the jobs with them.
_INT = "'[+-]?[0-9]+'"
_DBL = "'[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)'"


def _fields(table: str) -> str:
    return (f"SELECT partition, \"offset\", timestamp, "
            f"list_transform(string_split(regexp_replace(value, ';+$', ''), ';'), lambda x: trim(x)) AS fs "
            f"FROM {table}")


FEED_SQL = f"""
WITH f AS ({_fields('accel_feed')})
, p AS (
  SELECT *, coalesce(len(fs) >= 5 AND regexp_full_match(fs[1], {_INT})
         AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL AND regexp_full_match(fs[3], {_DBL})
         AND regexp_full_match(fs[4], {_DBL}) AND regexp_full_match(fs[5], {_DBL}), false) AS valid
  FROM f)
, feed AS (
  SELECT partition, "offset", valid, CASE WHEN valid THEN fs[1]::BIGINT END AS ms,
         CASE WHEN valid THEN fs[2] END AS deviceid, CASE WHEN valid THEN fs[3]::DOUBLE END AS x,
         CASE WHEN valid THEN fs[4]::DOUBLE END AS y, CASE WHEN valid THEN fs[5]::DOUBLE END AS z,
         timestamp
  FROM p)
"""

LOAD_ACCELEROMETER_FEED_SQL = FEED_SQL + 'SELECT partition, "offset", valid, ms, deviceid, x, y, z FROM feed'

_FORECAST_CTES = f"""
g AS ({_fields('forecast_feed')})
, fp AS (
  SELECT *, coalesce(len(fs) >= 2 AND regexp_full_match(fs[1], {_INT})
         AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL
         AND coalesce(list_bool_and(list_transform(fs[3:], lambda v: regexp_full_match(v, {_DBL}))), true),
         false) AS valid
  FROM g)
, fc AS (
  SELECT partition, "offset", valid, CASE WHEN valid THEN fs[1]::BIGINT END AS timestamp,
         CASE WHEN valid THEN fs[2] END AS deviceid,
         CASE WHEN valid THEN list_transform(fs[3:], lambda v: v::DOUBLE) END AS "values",
         fp.timestamp AS arrived
  FROM fp)
, latest AS (
  SELECT timestamp, deviceid, "values", partition, "offset" FROM fc WHERE valid
  QUALIFY row_number() OVER (PARTITION BY deviceid ORDER BY arrived DESC, partition DESC, "offset" DESC) = 1)
"""

FORECASTS_SQL = "WITH " + _FORECAST_CTES

LOAD_FORECAST_FEED_SQL = FORECASTS_SQL + 'SELECT partition, "offset", valid, timestamp, deviceid, "values" FROM fc'

LATEST_FORECASTS_SQL = FORECASTS_SQL + "SELECT * FROM latest"

EXPAND_FORECASTS_SQL = FORECASTS_SQL + """
, e AS (SELECT deviceid, timestamp, "values", unnest(range(len("values")::BIGINT)) AS i FROM latest)
SELECT deviceid, i::INT AS step, make_timestamp((timestamp + 1000 * i) * 1000) AS t, "values"[i + 1] AS value FROM e
"""


def recent_sql(as_of_ms: int = AS_OF) -> str:
    """DuckDB recent readings before as_of."""
    return FEED_SQL + f"""
, recent AS (SELECT partition, "offset", deviceid, ms, z, timestamp FROM feed
             WHERE valid AND ms > {as_of_ms} - 120000)
"""


RECENT_READINGS_SQL = recent_sql() + 'SELECT partition, "offset", deviceid, ms, z FROM recent'

_TREND = """
, pos AS (SELECT *, row_number() OVER (PARTITION BY deviceid ORDER BY timestamp, partition, "offset") AS x
          FROM recent)
, st AS (SELECT deviceid, count(*) AS n, regr_slope(z, x) AS slope, regr_intercept(z, x) AS intercept,
                max(ms) AS last_ms FROM pos GROUP BY 1 HAVING count(*) >= 2)
"""

FIT_TREND_SQL = recent_sql() + _TREND + "SELECT deviceid, n, slope, intercept FROM st"

FORECAST_TREND_SQL = recent_sql() + _TREND + """
SELECT deviceid, h::INT AS step, make_timestamp((last_ms + 1000 * h) * 1000) AS t,
       intercept + slope * (n + h) AS value
FROM st, range(1, 6) r(h)
"""


def _both_layers_sql(as_of_ms: int = AS_OF) -> str:
    return recent_sql(as_of_ms) + ", " + _FORECAST_CTES


DEVICE_COVERAGE_SQL = _both_layers_sql() + """
, bd AS (SELECT DISTINCT deviceid FROM latest), sd AS (SELECT DISTINCT deviceid FROM recent)
SELECT coalesce(bd.deviceid, sd.deviceid) AS deviceid,
       CASE WHEN bd.deviceid IS NOT NULL AND sd.deviceid IS NOT NULL THEN 'both'
            WHEN bd.deviceid IS NOT NULL THEN 'batch only' ELSE 'speed only' END AS coverage
FROM bd FULL OUTER JOIN sd ON bd.deviceid = sd.deviceid
"""

BLEND_FORECASTS_SQL = _both_layers_sql() + """
, b AS (SELECT deviceid, (timestamp + 1000 * i + 500) // 1000 AS sec, "values"[i + 1] AS batch
        FROM (SELECT *, unnest(range(len("values")::BIGINT)) AS i FROM latest))
, s AS (SELECT deviceid, (ms + 500) // 1000 AS sec, z AS speed FROM recent)
SELECT deviceid, make_timestamp(sec * 1000000) AS t, batch, speed, 0.4 * batch + 0.6 * speed AS value
FROM b JOIN s USING (deviceid, sec)
"""

RECENT_READINGS_STREAM_SQL = FEED_SQL + """
SELECT partition, "offset", deviceid, ms, z FROM feed
WHERE valid AND ms > (SELECT max(ms) FROM feed WHERE valid) - 120000
"""

PACK_RECENT_SERIES_SQL = recent_sql() + """
SELECT min(ms) AS timestamp, deviceid, list(z ORDER BY timestamp, partition, "offset") AS "values"
FROM recent GROUP BY deviceid
"""

_TREND_ROWS = """
, trend AS (SELECT deviceid, h::INT AS step, make_timestamp((last_ms + 1000 * h) * 1000) AS t,
                   intercept + slope * (n + h) AS value
            FROM st, range(1, 6) r(h))
, expanded AS (SELECT deviceid, i::INT AS step, make_timestamp((timestamp + 1000 * i) * 1000) AS t,
                      "values"[i + 1] AS value
               FROM (SELECT *, unnest(range(len("values")::BIGINT)) AS i FROM latest))
, bd AS (SELECT DISTINCT deviceid FROM latest), sd AS (SELECT DISTINCT deviceid FROM recent)
, b AS (SELECT deviceid, (timestamp + 1000 * i + 500) // 1000 AS sec, "values"[i + 1] AS batch
        FROM (SELECT *, unnest(range(len("values")::BIGINT)) AS i FROM latest))
, s AS (SELECT deviceid, (ms + 500) // 1000 AS sec, z AS speed FROM recent)
, blended AS (SELECT deviceid, make_timestamp(sec * 1000000) AS t, 0.4 * batch + 0.6 * speed AS value
              FROM b JOIN s USING (deviceid, sec))
"""

COMBINED_FORECAST_SQL = _both_layers_sql() + _TREND + _TREND_ROWS + """
SELECT deviceid, t, 'both' AS source, value FROM blended
WHERE deviceid IN (SELECT deviceid FROM bd) AND deviceid IN (SELECT deviceid FROM sd)
UNION ALL
SELECT deviceid, t, 'batch', value FROM expanded WHERE deviceid NOT IN (SELECT deviceid FROM sd)
UNION ALL
SELECT deviceid, t, 'speed', value FROM trend WHERE deviceid NOT IN (SELECT deviceid FROM bd)
"""

PREDICTION_OVERVIEW_SQL = _both_layers_sql() + _TREND + _TREND_ROWS + """
SELECT 'batch' AS section, deviceid, t, value FROM expanded
UNION ALL SELECT 'trend', deviceid, t, value FROM trend
UNION ALL SELECT 'recent', deviceid, make_timestamp(ms * 1000), z FROM recent
"""
