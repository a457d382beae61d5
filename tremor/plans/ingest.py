"""Ingest jobs over the raw topic table ``sensor_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as I
from ..operators import series as S
from ..operators.fusion import MAX_AGE_MS, fuse_motion, timed_xyz
from ..operators.sensors import sensor
from ..operators.tables import UNIFIED_TABLE
from ..session import new_run_dir
from ..sinks import tables as T
from ..sources.tables import read_table

MESSAGES = "sensor_messages"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def accelerometer_second_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's mean z acceleration per calendar second, from raw messages.

    Valid keys → payload readings → valid accelerometer readings (dated by the
    message timestamp) → one exchange on (deviceid, second) that drops
    redelivered copies and averages.
    """
    rows = I.sensor_readings(_messages(spark, tables_dir), "Accelerometer", dedupe=False)
    m = S.second_means(rows, "z", "date", tuple(I.ARRIVAL))
    return m.select("deviceid", F.col("t").alias("second"), F.col("value").alias("z_mean"), "n")


def filter_valid_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with usable keys, each (partition, offset) once."""
    m = _messages(spark, tables_dir).select("partition", "offset", "key", "value")
    return I.once_per_record(I.filter_valid_keys(m))


def explode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading of every payload as compact JSON, keyed by its arrival."""
    return I.explode_readings_as_text(_messages(spark, tables_dir))


def filter_sensor_type(spark: SparkSession, tables_dir: str, type_name: str = "Gyro") -> DataFrame:
    """Arrivals of the readings of one type (default Gyro)."""
    r = I.explode_readings(_messages(spark, tables_dir), "partition", "offset", "key")
    return I.filter_sensor_type(r, type_name).select(*I.ARRIVAL, "key").dropDuplicates(I.ARRIVAL)


def extract_sensor(spark: SparkSession, tables_dir: str, type_name: str) -> DataFrame:
    """Typed rows of one sensor type, once per arrival."""
    return I.sensor_readings(_messages(spark, tables_dir), sensor(type_name))


def fuse_motion_sensors(spark: SparkSession, tables_dir: str,
                        max_age_ms: int = MAX_AGE_MS) -> DataFrame:
    """Nine-axis rows: each gyro reading with the phone's latest accelerometer and
    magnetometer readings."""
    readings = timed_xyz(_messages(spark, tables_dir), "Gyro", "Accelerometer", "Magnetometer")
    return fuse_motion(readings, max_age_ms)


def extract_barometer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed barometer rows dated by their message."""
    return extract_sensor(spark, tables_dir, "Barometer")


def extract_battery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed battery rows with the payload date as text."""
    return extract_sensor(spark, tables_dir, "Battery")


def extract_gyro(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed gyroscope rows with the payload date as text."""
    return extract_sensor(spark, tables_dir, "Gyro")


def extract_magnetometer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed magnetometer rows with the payload date as text."""
    return extract_sensor(spark, tables_dir, "Magnetometer")


def extract_motion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed device-motion rows, attitude fields flattened."""
    return extract_sensor(spark, tables_dir, "DeviceMotion")


def extract_microphone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed microphone rows with the payload date as text."""
    return extract_sensor(spark, tables_dir, "Microphone")


def extract_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed light rows with the payload date as text."""
    return extract_sensor(spark, tables_dir, "Light")


def extract_accelerometer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed accelerometer rows dated by their message."""
    return extract_sensor(spark, tables_dir, "Accelerometer")


def rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything the ingest drops, with a reason per record or reading."""
    return I.rejected_readings(_messages(spark, tables_dir))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, valid, invalid and devices per sensor type label."""
    return I.ingest_quality_report(_messages(spark, tables_dir))


def gyro_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gyro table as the ingest leaves it: one row per (deviceid, date)."""
    from ..operators.tables import resolve
    return resolve(extract_sensor(spark, tables_dir, "Gyro"), "gyro")


def upsert_history(spark: SparkSession, tables_dir: str, table: str = "batteryhistory") -> DataFrame:
    """A history table after upserting its sensor's rows (last arrival per key)."""
    from ..operators.sensors import BY_TABLE, CURRENT_TABLES
    from ..operators.tables import resolve
    s = CURRENT_TABLES.get(table) or BY_TABLE[table]
    rows = I.sensor_readings(_messages(spark, tables_dir), s, dedupe=False)
    return resolve(rows, table)


def device_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's gyro history newest first, ranked by its date text."""
    from ..operators.tables import device_history as rank
    return rank(gyro_history(spark, tables_dir))


def unify_xyz_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert accelerometer, gyro and magnetometer readings into one x/y/z table; the table
    as stored."""
    from ..streaming.ingest import unified_rows
    root = f"{new_run_dir(spark, 'unify-xyz')}/tables"
    T.ensure_sensor_tables(spark, root, tables=(UNIFIED_TABLE,))
    T.write_batch(unified_rows(_messages(spark, tables_dir)), root, UNIFIED_TABLE, 0)
    return T.read_resolved(spark, root, UNIFIED_TABLE)


def publish_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records passed on unvalidated, an absent key replaced."""
    from ..sinks.topics import publish_messages as publish
    return publish(I.once_per_record(_messages(spark, tables_dir)))


def forward_messages(spark: SparkSession, tables_dir: str,
                     endpoint: str = "http://ingest.example.org/sensorReading/") -> DataFrame:
    """The POST requests forwarding would send (url, body) per valid record."""
    from ..sinks.http import forward_requests
    valid = I.filter_valid_keys(_messages(spark, tables_dir))
    return forward_requests(I.once_per_record(valid), endpoint)


def batch_counts(spark: SparkSession, tables_dir: str, interval: str = "30 seconds") -> DataFrame:
    """Records per tumbling batch window of record time."""
    from ..operators.stats import batch_counts as counts
    return counts(_messages(spark, tables_dir), interval)


# DuckDB statements of what the ingest jobs return, over a view named
# sensor_messages; tests compare the jobs with them.
READINGS_SQL = """
WITH rec AS (
  SELECT key, value, partition, "offset", timestamp FROM sensor_messages
  QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1
), doc AS (
  SELECT *, CASE WHEN json_valid(value) THEN json(value) END AS d,
         coalesce(length(key) > 0 AND lower(key) NOT IN ('(none)', 'curl'), false) AS valid_key
  FROM rec
), readings AS (
  SELECT partition, "offset", key, timestamp, valid_key, 0 AS pos, d AS r
  FROM doc WHERE json_type(d) = 'OBJECT'
  UNION ALL
  SELECT partition, "offset", key, timestamp, valid_key, i AS pos,
         json_extract(d, '$[' || i || ']') AS r
  FROM (SELECT *, unnest(range(json_array_length(d)::BIGINT)) AS i FROM doc WHERE json_type(d) = 'ARRAY')
), typed AS (
  SELECT *, CASE WHEN json_type(r, '$.type') = 'VARCHAR' THEN json_extract_string(r, '$.type') END AS type
  FROM readings
)
"""


def _num(path: str) -> str:
    return (f"CASE WHEN json_type(r, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract(r, '{path}')::DOUBLE END")


def _text(path: str) -> str:
    return (f"CASE WHEN json_type(r, '{path}') NOT IN ('NULL', 'OBJECT', 'ARRAY') "
            f"THEN json_extract_string(r, '{path}') END")


def sensor_rows_sql(type_name: str) -> str:
    """DuckDB rows of one sensor type, once per arrival (after READINGS_SQL)."""
    s = sensor(type_name)
    cols = ["key AS deviceid"] + (["timestamp AS date"] if s.dated_by_record else [])
    cols += [f"{_num(f.path) if f.kind == 'number' else _text(f.path)} AS {f.column}" for f in s.fields]
    names = ["deviceid", "date"] + [f.column for f in s.fields if f.column != "date"]
    inner = (f"SELECT {', '.join(cols)}, partition, \"offset\", pos FROM typed "
             f"WHERE valid_key AND type = '{type_name}'")
    cond = " AND ".join(f"{c} IS NOT NULL" for c in names)
    return f"SELECT * FROM ({inner}) WHERE {cond}"


FUSE_MOTION_SENSORS_SQL = READINGS_SQL + rf"""
, dated AS (SELECT *, json_extract_string(r, '$.date') AS d FROM typed
            WHERE valid_key AND json_type(r, '$.date') = 'VARCHAR')
, xyz AS (SELECT key AS deviceid, type, partition, "offset", pos, epoch_ms(try_cast(d AS TIMESTAMPTZ)) AS ms,
                 {_num('$.x')} AS x, {_num('$.y')} AS y, {_num('$.z')} AS z
          FROM dated WHERE regexp_full_match(
            d, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}[+-]\d\d:\d\d'))
, ok AS (SELECT * FROM xyz WHERE ms IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)
, best AS (SELECT * FROM ok QUALIFY row_number() OVER (
             PARTITION BY deviceid, type, ms ORDER BY partition DESC, "offset" DESC, pos DESC) = 1)
, a AS (SELECT * FROM best WHERE type = 'Accelerometer')
, m AS (SELECT * FROM best WHERE type = 'Magnetometer')
SELECT g.partition, g."offset", g.pos, g.deviceid, make_timestamp(g.ms * 1000) AS t,
       g.x AS gx, g.y AS gy, g.z AS gz,
       CASE WHEN g.ms - a.ms <= 1000 THEN a.x END, CASE WHEN g.ms - a.ms <= 1000 THEN a.y END,
       CASE WHEN g.ms - a.ms <= 1000 THEN a.z END, CASE WHEN g.ms - m.ms <= 1000 THEN m.x END,
       CASE WHEN g.ms - m.ms <= 1000 THEN m.y END, CASE WHEN g.ms - m.ms <= 1000 THEN m.z END
FROM (SELECT * FROM ok WHERE type = 'Gyro') g
ASOF LEFT JOIN a ON g.deviceid = a.deviceid AND g.ms >= a.ms
ASOF LEFT JOIN m ON g.deviceid = m.deviceid AND g.ms >= m.ms
"""

def _sensor_dashboard_sql() -> str:
    from ..operators.sensors import SENSORS
    parts = []
    for s in SENSORS:
        time = "date::TIMESTAMP" if s.dated_by_record else (
            r"CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d\d:\d\d') "
            "THEN make_timestamp(epoch_us(try_cast(date AS TIMESTAMPTZ))) END")
        fields = ", ".join(f"{{'field': '{f.column}', 'v': {f.column}}}"
                           for f in s.fields if f.kind == "number")
        parts.append(f"SELECT deviceid, '{s.type_name}' AS sensortype, {time} AS t, "
                     f"unnest([{fields}]) AS f FROM ({sensor_rows_sql(s.type_name)})")
    return READINGS_SQL + f"""
, readings_by_field AS ({" UNION ALL ".join(parts)})
SELECT deviceid, sensortype, f.field, date_trunc('minute', t) AS minute, count(*) AS n,
       avg(f.v) AS mean, min(f.v) AS lowest, max(f.v) AS highest
FROM readings_by_field WHERE t IS NOT NULL GROUP BY 1, 2, 3, 4
"""


SENSOR_DASHBOARD_SQL = _sensor_dashboard_sql()

ACCELEROMETER_SECOND_MEANS_SQL = READINGS_SQL + f"""
, acc AS ({sensor_rows_sql('Accelerometer')})
SELECT deviceid, date_trunc('second', date) AS second, avg(z) AS z_mean, count(*) AS n
FROM acc GROUP BY 1, 2
"""

FILTER_VALID_KEYS_SQL = """
SELECT partition, "offset", key, value FROM sensor_messages
WHERE length(key) > 0 AND lower(key) NOT IN ('(none)', 'curl')
QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1
"""

EXPLODE_READINGS_SQL = READINGS_SQL + """
SELECT partition, "offset", pos, key, r::VARCHAR AS reading FROM readings
"""

FILTER_SENSOR_TYPE_SQL = READINGS_SQL + """
SELECT partition, "offset", pos, key FROM typed WHERE type = 'Gyro'
"""


def extract_sql(type_name: str) -> str:
    """DuckDB rows of one sensor type, once per arrival."""
    return READINGS_SQL + sensor_rows_sql(type_name)


_TYPE_NAMES = ", ".join(f"'{s}'" for s in ("Accelerometer", "Barometer", "Battery", "Gyro",
                                            "Magnetometer", "DeviceMotion", "Microphone", "Light"))


def _own_rules_sql() -> str:
    from ..operators.sensors import SENSORS
    parts = []
    for s in SENSORS:
        checks = " AND ".join(
            f"({_num(f.path) if f.kind == 'number' else _text(f.path)}) IS NOT NULL" for f in s.fields)
        parts.append(f"WHEN type = '{s.type_name}' THEN ({checks})")
    return "CASE " + " ".join(parts) + " END"


INGEST_QUALITY_REPORT_SQL = READINGS_SQL + f"""
, labelled AS (
  SELECT key, CASE WHEN type IN ({_TYPE_NAMES}) THEN type ELSE 'other' END AS type_label,
         coalesce({_own_rules_sql()}, false) AS ok
  FROM typed WHERE valid_key
)
SELECT type_label, count(*) AS readings, sum(ok::INT)::BIGINT AS valid,
       (count(*) - sum(ok::INT))::BIGINT AS invalid, count(DISTINCT key) AS devices
FROM labelled GROUP BY 1
"""

REJECTED_READINGS_SQL = READINGS_SQL + f"""
SELECT partition, "offset", NULL::INT AS pos, key, 'bad key' AS reason FROM doc WHERE NOT valid_key
UNION ALL
SELECT partition, "offset", NULL::INT, key, 'unreadable payload' FROM doc
WHERE valid_key AND coalesce(json_type(d) NOT IN ('OBJECT', 'ARRAY'), true)
UNION ALL
SELECT partition, "offset", pos, key,
       CASE WHEN type IS NULL THEN 'no type'
            WHEN type NOT IN ({_TYPE_NAMES}) THEN 'unknown type'
            ELSE 'bad fields' END
FROM typed WHERE valid_key AND (type IS NULL OR type NOT IN ({_TYPE_NAMES}) OR NOT {_own_rules_sql()})
"""


def _latest_sql(type_name: str, keys: str) -> str:
    return (READINGS_SQL + f", rows AS ({sensor_rows_sql(type_name)})\n"
            f"SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY {keys} "
            f"ORDER BY partition DESC, \"offset\" DESC, pos DESC) = 1\n")


BACKFILL_GYRO_SQL = _latest_sql("Gyro", "deviceid, date")
BACKFILL_ACCELEROMETER_SQL = extract_sql("Accelerometer")
UPSERT_HISTORY_SQL = _latest_sql("Battery", "deviceid, date")
TRACK_BATTERY_CURRENT_SQL = _latest_sql("Battery", "deviceid")
TRACK_GYRO_CURRENT_SQL = _latest_sql("Gyro", "deviceid")

DEVICE_HISTORY_SQL = f"""
SELECT deviceid, (row_number() OVER (PARTITION BY deviceid ORDER BY date DESC))::INT AS rank,
       date, x, y, z
FROM ({BACKFILL_GYRO_SQL})
"""

UNIFY_XYZ_READINGS_SQL = READINGS_SQL + f"""
, acc AS ({sensor_rows_sql('Accelerometer')})
, other AS (
  SELECT 'Gyro' AS sensortype, * FROM ({sensor_rows_sql('Gyro')})
  UNION ALL
  SELECT 'Magnetometer', * FROM ({sensor_rows_sql('Magnetometer')}))
SELECT 'Accelerometer' AS sensortype, partition, "offset", pos, deviceid,
       strftime(date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS date, x, y, z FROM acc
UNION ALL
SELECT sensortype, partition, "offset", pos, deviceid, date, x, y, z FROM other
QUALIFY row_number() OVER (PARTITION BY deviceid, sensortype, date
                           ORDER BY partition DESC, "offset" DESC, pos DESC) = 1
"""


def _route_counts_sql() -> str:
    from ..operators.sensors import SENSORS
    parts = []
    for s in SENSORS:
        body = (f"({sensor_rows_sql(s.type_name)})" if s.dated_by_record else
                f"(SELECT * FROM ({sensor_rows_sql(s.type_name)}) QUALIFY row_number() OVER "
                f"(PARTITION BY deviceid, date ORDER BY partition DESC, \"offset\" DESC, pos DESC) = 1)")
        parts.append(f"SELECT '{s.table}' AS table_name, count(*) AS rows, "
                     f"count(DISTINCT deviceid) AS devices FROM {body}")
    parts.append("SELECT 'batterycurrent', count(DISTINCT deviceid), count(DISTINCT deviceid) "
                 f"FROM ({sensor_rows_sql('Battery')})")
    return READINGS_SQL + "\n UNION ALL \n".join(parts)


ROUTE_SENSORS_SQL = _route_counts_sql()

PUBLISH_MESSAGES_SQL = """
SELECT partition, "offset", coalesce(key, '(none)') AS key, value FROM sensor_messages
QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1
"""

READ_MESSAGES_SQL = """
SELECT key, value, topic, partition, "offset", timestamp FROM sensor_messages
WHERE topic = 'sensor-reading'
QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1
"""

MESSAGE_TOTALS_STREAM_SQL = """
SELECT count(*) AS messages, coalesce(sum(coalesce(length(value), 0)), 0)::BIGINT AS chars
FROM sensor_messages
"""

BATCH_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 30 SECOND, timestamp) AS batch_start, count(*) AS records
FROM sensor_messages GROUP BY 1
"""

ARCHIVE_MESSAGES_SQL = """
SELECT partition, "offset", coalesce(key, '(none)') AS key,
       CASE WHEN value IS NULL THEN 'null'
            WHEN json_valid(value) AND NOT regexp_full_match(trim(value), '[+-]?(NaN|Infinity)')
            THEN json(value)::VARCHAR
            ELSE to_json(value)::VARCHAR END AS payload
FROM sensor_messages
QUALIFY row_number() OVER (PARTITION BY partition, "offset") = 1
"""


def upload_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: delay between taking readings and sending them; offline uploads."""
    return I.upload_delays(_messages(spark, tables_dir))


UPLOAD_DELAYS_SQL = READINGS_SQL + f"""
, dated AS (
  SELECT partition, "offset", key, timestamp,
         try_strptime({_text('$.date')}, '%Y-%m-%dT%H:%M:%S.%g%z') AS taken
  FROM typed WHERE valid_key)
, per_msg AS (
  SELECT key, epoch_ms(timestamp) - epoch_ms(max(taken)) AS delay
  FROM dated WHERE taken IS NOT NULL GROUP BY partition, "offset", key, timestamp)
SELECT key AS deviceid, count(*) AS messages, avg(delay) / 1000 AS mean_delay_s,
       max(delay) / 1000 AS max_delay_s, sum(CASE WHEN delay > 3600000 THEN 1 ELSE 0 END)::BIGINT AS offline_uploads
FROM per_msg GROUP BY 1
"""


def battery_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: battery level drain per hour over its battery history."""
    from ..operators.tables import battery_drain as drain
    return drain(upsert_history(spark, tables_dir, "batteryhistory"))


BATTERY_DRAIN_SQL = f"""
WITH h AS ({UPSERT_HISTORY_SQL})
, t AS (SELECT deviceid, try_strptime(date, '%Y-%m-%dT%H:%M:%S.%g%z') AS taken, batterylevel AS y FROM h)
SELECT deviceid, count(*) AS readings, min(taken) AS first, max(taken) AS last,
       arg_min(y, taken) AS first_level, arg_max(y, taken) AS last_level,
       CASE WHEN count(DISTINCT taken) >= 2
            THEN -regr_slope(y, epoch_us(taken) / 1000000.0) * 3600.0 END AS drain_per_hour
FROM t WHERE taken IS NOT NULL GROUP BY 1
"""
