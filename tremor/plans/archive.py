"""Jobs over archive files: restore, repair, convert and replay backups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import is_valid_key
from ..operators import ingest as I
from ..operators.sensors import SENSORS
from ..session import new_run_dir
from ..sinks.archive import compact_archive as write_compacted
from ..sinks.archive import compacted_archive
from ..sinks import tables as T
from ..sinks.erasure import erase_phone
from ..sources import archives as A
from ..sources.tables import read_table, table_path
from ..streaming.ingest import route_batch
from ..streaming.runner import DEFAULT_TOPIC


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_files").select("path", "content")


def restore_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed entries of the JSON backup files; files that do not parse are reported once."""
    return A.restore_archive(_files(spark, tables_dir))


def repair_legacy_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed payload blocks recovered from legacy 'key: [ ... ]' dumps."""
    return A.repair_legacy_archive(_files(spark, tables_dir))


def read_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages from captured 'key;json' .data files."""
    return A.read_keyed_lines(_files(spark, tables_dir))


def read_json_documents(spark: SparkSession, tables_dir: str, type_name: str = "Accelerometer") -> DataFrame:
    """Readings of one sensor type from captured payload files."""
    return A.read_json_documents(_files(spark, tables_dir), type_name)


def read_json_inferred_rows(spark: SparkSession, tables_dir: str, type_name: str = "Gyro") -> DataFrame:
    """Members of one sensor type's readings in captured documents, with inferred types."""
    return A.inferred_members(read_table(spark, tables_dir, "capture_documents"), type_name)


def keyed_lines_from_backups(files: DataFrame) -> DataFrame:
    """(path, idx, key, line): each backup entry as a ``key;json`` line."""
    e = A.restore_archive(files).where("parsed")
    return e.select("path", "idx", "key", F.concat("key", F.lit(";"), "value").alias("line"))


def export_keyed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each backup entry as a 'key;json' line for reprocessing."""
    return keyed_lines_from_backups(_files(spark, tables_dir))


def replay_messages(files: DataFrame) -> DataFrame:
    """(key, value) of every backup entry and every captured key line."""
    return A.archived_messages(files).unionByName(A.read_keyed_lines(files).select("key", "value"))


def replay_counts(messages: DataFrame) -> DataFrame:
    """(sensortype, readings, devices): readings passing their type's rules per
    type, zero rows included; every occurrence counts."""
    r = I.explode_readings(messages.where(is_valid_key(F.col("key"))), "key")
    ok = r.select("key", I.reading_type().alias("sensortype"),
                  I.passes_own_rules().alias("ok")).where("ok")
    counts = ok.groupBy("sensortype").agg(F.count(F.lit(1)).alias("readings"),
                                          F.count_distinct("key").alias("devices"))
    spark = messages.sparkSession
    types = spark.createDataFrame([(s.type_name,) for s in SENSORS], "sensortype string")
    return (types.join(F.broadcast(counts), "sensortype", "left")
            .select("sensortype", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
                    F.coalesce("devices", F.lit(0)).cast("long").alias("devices")))


def replayed_records(files: DataFrame) -> DataFrame:
    """Restored messages as topic records (path, modified, content files in).

    They are dated by their file. Each gets a negative partition from its file and key, and
    an offset from its file's time and its place, so that a second replay changes nothing
    and records that the topic delivered count as later ones.
    """
    found = A.restore_archive(files).where("parsed").select("path", F.col("idx").alias("_at"), "key", "value")
    found = found.unionByName(A.read_keyed_lines(files).select(
        "path", F.col("line_no").alias("_at"), "key", "value"))
    place = F.unix_millis("modified") * (1 << 20) + F.col("_at")
    return found.join(files.select("path", "modified"), "path").select(
        "key", "value", F.lit(DEFAULT_TOPIC).alias("topic"),
        (-1 - F.pmod(F.hash("path", "key"), F.lit((1 << 31) - 1))).cast("int").alias("partition"),
        place.alias("offset"), F.col("modified").alias("timestamp"))


def replay_archive_to_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the readings of backups and key lines into the sensor tables below ``root``
    (default: a new folder); valid readings and devices per sensor type."""
    root = root or f"{new_run_dir(spark, 'replay')}/tables"
    files = read_table(spark, tables_dir, "archive_files")
    T.ensure_sensor_tables(spark, root, tables=T.ROUTED_TABLES)
    route_batch(replayed_records(files), 0, root, writer="replay")
    return replay_counts(replay_messages(files))


def compact_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One backup file per hour in place of one per batch; every element as written."""
    run = new_run_dir(spark, "compact-archive")
    write_compacted(read_table(spark, tables_dir, "archive_files"), run)
    return compacted_archive(spark, run)


#: The tables that hold readings or forecasts of phones.
PHONE_TABLES = ("sensor_messages", "accel_history", "accel_feed", "forecast_feed", "ingest_requests",
                "archive_files")
#: The test phone, whose recordings may always be erased.
TEST_PHONE = "0C7F3E9A-5B21-4D6E-9F08-3A1B7C4D2E60"


def erase_device(spark: SparkSession, tables_dir: str, phone: str = TEST_PHONE,
                 root: str | None = None) -> DataFrame:
    """Write all stored tables anew without one phone, below ``root`` (default: a new folder).

    (table_name, rows_read, rows_hit): a row is hit if a text column contains the phone's id.
    Such rows go; backup files stay with the messages of other phones. The old tables are
    left as they are: switch to the new ones, then delete the old.
    """
    root = root or new_run_dir(spark, "erased")
    report = [(name, *erase_phone(read_table(spark, tables_dir, name), phone, table_path(root, name),
                                  of_files=name == "archive_files")) for name in PHONE_TABLES]
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_hit bigint")


# DuckDB statements of what the archive jobs return, over a view named
# archive_files; tests compare the jobs with them.
BACKUP_DOCS_SQL = """
WITH f AS (SELECT path, content FROM archive_files
           WHERE starts_with(path, 'archive/') AND ends_with(path, '.json'))
, d AS (SELECT path, CASE WHEN json_valid(content) THEN json(content) END AS doc FROM f)
, k AS (SELECT path, doc,
          coalesce(json_type(doc) = 'ARRAY'
                   AND coalesce(list_bool_and(list_transform(json_extract(doc, '$[*]'),
                                                             lambda e: json_type(e) = 'OBJECT')), true),
                   false) AS parsed
        FROM d)
, el AS (SELECT path, i AS idx, json_extract(doc, '$[' || i || ']')::MAP(VARCHAR, JSON) AS m
         FROM (SELECT *, unnest(range(json_array_length(doc)::BIGINT)) AS i FROM k WHERE parsed))
, entries AS (SELECT path, idx, e.key AS key, coalesce(e.value::VARCHAR, 'null') AS value
              FROM (SELECT path, idx, unnest(map_entries(m)) AS e FROM el))
"""

RESTORE_ARCHIVE_SQL = BACKUP_DOCS_SQL + """
SELECT path, idx::INT AS idx, key, value, true AS parsed FROM entries
UNION ALL
SELECT path, NULL::INT, NULL, NULL, false FROM k WHERE NOT parsed
"""

KEYED_LINES_SQL = r"""
, kf AS (SELECT path, string_split_regex(content, '\r\n|\r|\n') AS ls FROM archive_files
         WHERE ends_with(path, '.data'))
, kl AS (SELECT path, (i + 1)::INT AS line_no, ls[i + 1] AS line
         FROM (SELECT *, unnest(range(len(ls)::BIGINT)) AS i FROM kf))
, keyed AS (SELECT path, line_no, split_part(line, ';', 1) AS key,
                   substr(line, strpos(line, ';') + 1) AS value
            FROM kl WHERE strpos(line, ';') > 0)
"""

COMPACT_ARCHIVE_SQL = BACKUP_DOCS_SQL + """
, whole AS (SELECT date_trunc('hour', modified) AS hour, modified, path, i,
                json_extract(doc, '$[' || i || ']')::VARCHAR AS entry
         FROM (SELECT *, unnest(range(json_array_length(doc)::BIGINT)) AS i FROM k WHERE parsed)
         JOIN archive_files USING (path))
SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY modified, path, i) - 1 AS idx,
       path, entry, true AS readable FROM whole
UNION ALL
SELECT date_trunc('hour', modified), NULL, path, NULL, false
FROM k JOIN archive_files USING (path) WHERE NOT parsed
"""

ERASE_DEVICE_SQL = f"""
WITH texts AS (
  SELECT 'sensor_messages' AS table_name, concat_ws(chr(0), key, value, topic) AS text FROM sensor_messages
  UNION ALL SELECT 'accel_history', deviceid FROM accel_history
  UNION ALL SELECT 'accel_feed', concat_ws(chr(0), key, value, topic) FROM accel_feed
  UNION ALL SELECT 'forecast_feed', concat_ws(chr(0), key, value, topic) FROM forecast_feed
  UNION ALL SELECT 'ingest_requests', concat_ws(chr(0), auth_user, path_key, device_id, device_type, body)
            FROM ingest_requests
  UNION ALL SELECT 'archive_files', concat_ws(chr(0), path, replace(replace(content, chr(10), ''), chr(13), ''))
            FROM archive_files)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (contains(text, '{TEST_PHONE}')) AS rows_hit
FROM texts GROUP BY 1
"""

READ_KEYED_LINES_SQL = "WITH " + KEYED_LINES_SQL.lstrip().lstrip(",") + """
SELECT path, line_no, key, value FROM keyed
"""

READ_JSON_DOCUMENTS_SQL = """
WITH d AS (SELECT path, CASE WHEN json_valid(content) THEN json(content) END AS doc
           FROM archive_files WHERE starts_with(path, 'capture/'))
, r AS (SELECT path, 0 AS pos, doc AS r FROM d WHERE json_type(doc) = 'OBJECT'
        UNION ALL
        SELECT path, i, json_extract(doc, '$[' || i || ']')
        FROM (SELECT *, unnest(range(json_array_length(doc)::BIGINT)) AS i FROM d
              WHERE json_type(doc) = 'ARRAY'))
SELECT path, pos::INT AS pos, r::VARCHAR AS reading FROM r
WHERE json_type(r, '$.type') = 'VARCHAR' AND json_extract_string(r, '$.type') = 'Accelerometer'
"""


def _replay_sql() -> str:
    from .ingest import _own_rules_sql
    return BACKUP_DOCS_SQL + KEYED_LINES_SQL + f"""
, msgs AS (SELECT key, value FROM entries UNION ALL SELECT key, value FROM keyed)
, docs AS (SELECT key, CASE WHEN json_valid(value) THEN json(value) END AS d FROM msgs
           WHERE length(key) > 0 AND lower(key) NOT IN ('(none)', 'curl'))
, readings AS (SELECT key, d AS r FROM docs WHERE json_type(d) = 'OBJECT'
               UNION ALL
               SELECT key, json_extract(d, '$[' || i || ']')
               FROM (SELECT *, unnest(range(json_array_length(d)::BIGINT)) AS i FROM docs
                     WHERE json_type(d) = 'ARRAY'))
, typed AS (SELECT key, r, CASE WHEN json_type(r, '$.type') = 'VARCHAR'
                                THEN json_extract_string(r, '$.type') END AS type FROM readings)
, ok AS (SELECT key, type FROM typed WHERE {_own_rules_sql()})
, types AS (SELECT unnest(['Accelerometer', 'Barometer', 'Battery', 'Gyro', 'Magnetometer',
                           'DeviceMotion', 'Microphone', 'Light']) AS sensortype)
SELECT sensortype, count(ok.key)::BIGINT AS readings, count(DISTINCT ok.key)::BIGINT AS devices
FROM types LEFT JOIN ok ON ok.type = types.sensortype GROUP BY 1
"""


REPLAY_ARCHIVE_TO_TABLES_SQL = _replay_sql()


def write_repaired_archive(spark: SparkSession, files: DataFrame, out_root: str) -> DataFrame:
    """Write each legacy dump's blocks as ``<path>.json`` below ``out_root``;
    returns (path, chars) of the files written."""
    from ..sinks.archive import repaired_files, write_files
    return write_files(repaired_files(A.repair_legacy_archive(files)), out_root)


def write_keyed_lines(spark: SparkSession, files: DataFrame, out_root: str) -> DataFrame:
    """Write each backup file's entries as ``key;json`` lines to a ``.data``
    file below ``out_root``; returns (path, chars) of the files written."""
    from ..sinks.archive import keyed_line_files, write_files
    return write_files(keyed_line_files(keyed_lines_from_backups(files)), out_root)
