"""Writing archives: per-batch JSON backups, repaired legacy files and
keyed-line exports.

Backups hold one JSON array per batch, one ``{"key" : payload}`` object per
line; keys are escaped JSON strings, payloads are minified JSON, and a payload
that is not JSON is stored as a JSON string so the file always parses.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import key_or_absent
from ..functions.payload import compact_json, json_string, parse_document, with_repeated_keys
from ..operators.tables import utc_text
from ..sources.archives import backup_elements, compact, read_archive_files

# Backup folders are named by batch time at UTC+2.
ARCHIVE_ZONE = timezone(timedelta(hours=2))
ARCHIVE_TIME_FORMAT = "%Y-%m-%dT%H-%M-%S"


def archived_records(messages: DataFrame) -> DataFrame:
    """(partition, offset, key, payload) for each record, the payload as JSON."""
    key = key_or_absent(F.col("key"))
    payload = F.coalesce(compact_json(parse_document(F.col("value"))),
                         json_string(F.col("value")), F.lit("null"))
    return with_repeated_keys(messages).select("partition", "offset", key.alias("key"), payload.alias("payload"))


def archive_entries(records: DataFrame) -> DataFrame:
    """Archived records with ``entry``, their object in the backup file."""
    return records.select("*", F.concat(F.lit("{"), json_string(F.col("key")), F.lit(" : "),
                                        F.col("payload"), F.lit("}")).alias("entry"))


def archive_dir_name(batch_id: int, now: datetime | None = None) -> str:
    t = (now or datetime.now(timezone.utc)).astimezone(ARCHIVE_ZONE)
    return f"{t.strftime(ARCHIVE_TIME_FORMAT)}+0200-{batch_id}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_single_text(lines: DataFrame, order: list[str], target: str) -> None:
    """Write the ``line`` column, sorted by ``order``, as one text file ``target``.

    One task sorts (spilling to disk) and writes, so the order is certain and no
    line list is held in memory. The file is
    written to a scratch folder of this call and moved into place; an existing
    file at ``target`` (a retry of the same batch) is left as it is.
    """
    spark = lines.sparkSession
    scratch = f"{target}.tmp-{uuid.uuid4().hex[:8]}"
    lines.repartition(1).sortWithinPartitions(*order).select("line").write.mode("overwrite").text(scratch)
    fs, scratch_path = _hadoop_fs(spark, scratch)
    jvm = spark.sparkContext._jvm
    parts = [s.getPath() for s in fs.listStatus(scratch_path) if s.getPath().getName().startswith("part-")]
    dest = jvm.org.apache.hadoop.fs.Path(target)
    # A retried batch finds its file already in place with the same content.
    if parts and not fs.exists(dest):
        fs.rename(parts[0], dest)
    fs.delete(scratch_path, True)


def write_archive_batch(messages: DataFrame, root: str, batch_id: int,
                        now: datetime | None = None, index: str | None = None) -> str | None:
    """One backup file for a non-empty batch: ``<root>/<time>+0200-<id>/part-00000.json``.

    With ``index`` the archived records are also stored as ``<index>/batch=<id>``.
    Payloads are parsed once for both. Returns the folder, or None for an empty batch
    (nothing is written).
    """
    records = archived_records(messages).persist()
    try:
        if records.isEmpty():
            return None
        entries = archive_entries(records)
        last = records.agg(F.max(F.struct("partition", "offset"))).scalar()
        sort_key = F.struct("partition", "offset")
        body = entries.select(
            F.lit(1).alias("_part"), "partition", "offset",
            F.concat(F.col("entry"), F.when(sort_key == last, F.lit("")).otherwise(F.lit(","))).alias("line"))
        spark = messages.sparkSession
        edges = spark.createDataFrame([(0, "["), (2, "]")], "_part int, line string").select(
            "_part", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"), "line")
        folder = f"{root.rstrip('/')}/{archive_dir_name(batch_id, now)}"
        write_single_text(body.unionByName(edges), ["_part", "partition", "offset"],
                          f"{folder}/part-00000.json")
        if index:
            records.write.mode("overwrite").parquet(f"{index.rstrip('/')}/batch={batch_id}")
        return folder
    finally:
        records.unpersist()


WRITTEN_SCHEMA = "path string, chars bigint"


def arrow_files(root: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a folder (local, HDFS, S3, GCS) and the folder's path in it."""
    base = root.rstrip("/")
    return pafs.FileSystem.from_uri(base) if "://" in base or base.startswith("file:") else (
        pafs.LocalFileSystem(), base)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each (path, text) row as the file ``<root>/<path>`` from the executors.

    Uses Arrow's file systems (local, HDFS, S3, GCS); returns (path, chars).
    Each row is one whole file, so rows must stay file-sized.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, prefix = arrow_files(root)
        for pdf in batches:
            for rel, text in zip(pdf["path"], pdf["text"]):
                full = f"{prefix}/{rel}"
                filesystem.create_dir(full.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(full) as out:
                    out.write(text.encode("utf-8"))
            yield pd.DataFrame({"path": pdf["path"], "chars": pdf["text"].str.len()})

    return files.select("path", "text").mapInPandas(write, WRITTEN_SCHEMA)


def repaired_files(repaired: DataFrame) -> DataFrame:
    """(path, text): each legacy file's blocks as a JSON array, path + '.json'.

    A block that is not valid JSON is stored as a JSON string, so the file always parses.
    The array holds one file's blocks, so its size is bounded by that file.
    """
    value = F.when(F.col("valid"), F.col("value")).otherwise(json_string(F.col("value")))
    entry = F.concat(F.lit("{"), json_string(F.col("key")), F.lit(" : "), value, F.lit("}"))
    per_file = repaired.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("idx", entry.alias("e")))).alias("_es"))
    text = F.concat(F.lit("[\n"), F.array_join(F.transform("_es", lambda x: x["e"]), ",\n"),
                    F.lit("\n]\n"))
    return per_file.select(F.concat("path", F.lit(".json")).alias("path"), text.alias("text"))


def keyed_line_files(lines: DataFrame) -> DataFrame:
    """(path, text): the ``key;json`` lines of each backup file as a ``.data`` file."""
    per_file = lines.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("idx", "key", "line"))).alias("_ls"))
    text = F.concat(F.array_join(F.transform("_ls", lambda x: x["line"]), "\n"), F.lit("\n"))
    name = F.regexp_replace("path", r"\.json$", ".data")
    return per_file.select(name.alias("path"), text.alias("text"))


HOURLY_FILE = "archive/sensor-reading/{}/part-00000.json"


def compact_archive(files: DataFrame, root: str) -> None:
    """Merge the backup files of each hour (path, modified, content) into one below ``root``.

    An hour's elements are written one by one, in the order of their files, so its size does
    not matter. The file replaces an earlier one when it is complete. Files that do not parse
    are copied to ``files/quarantine``. ``sources`` keeps which file each element came from.
    """
    stamp = utc_text(F.col("modified"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    elements = backup_elements(files.withColumn("stamp", stamp), "stamp").withColumn(
        "hour", F.substring("stamp", 1, 13))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = arrow_files(f"{root}/files")
        hour, out, idx, target, draft = None, None, 0, "", ""

        def finish() -> None:
            if out:
                out.write(b"\n]\n")
                out.close()
                filesystem.move(draft, target)

        for batch in batches:
            ids = []
            for path, i, element, of in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(None if i is None else (idx if of == hour else 0))
                if i is None:
                    copy = f"{base}/quarantine/{path}"
                    filesystem.create_dir(copy.rsplit("/", 1)[0], recursive=True)
                    with filesystem.open_output_stream(copy) as whole:
                        whole.write((element or "").encode())
                    continue
                if of != hour:
                    finish()
                    hour, idx, target = of, 0, f"{base}/{HOURLY_FILE.format(of)}"
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    draft = f"{target}.{uuid.uuid4().hex}.draft"
                    out = filesystem.open_output_stream(draft)
                out.write((b",\n" if idx else b"[\n") + compact(element).encode())
                idx += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(3), pa.array(ids, pa.int64()), batch.column(0)], ["hour", "idx", "path"])
        finish()

    written = (elements.repartition("hour").sortWithinPartitions("hour", "stamp", "path", "idx")
               .select("path", "idx", "element", "hour")
               .mapInArrow(write, "hour string, idx long, path string"))
    (written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour").parquet(f"{root}/sources"))


def compacted_archive(spark: SparkSession, root: str) -> DataFrame:
    """(hour, idx, path, entry, readable) as ``compact_archive`` left them below ``root``."""
    hour = F.to_timestamp("hour", "yyyy-MM-dd'T'HH")
    sources = spark.read.schema("idx long, path string, hour string").parquet(f"{root}/sources")
    of = F.regexp_extract("path", HOURLY_FILE.format("([^/]*)"), 1)
    found = backup_elements(read_archive_files(spark, f"{root}/files")).select(
        of.alias("hour"), F.col("idx").cast("long").alias("idx"), F.col("element").alias("entry"))
    return sources.join(found, ["hour", "idx"], "left").select(
        hour.alias("hour"), "idx", "path", "entry", F.col("idx").isNotNull().alias("readable"))
