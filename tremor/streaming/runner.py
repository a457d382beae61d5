"""Stream sources, triggers and running a query to the end of its input."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..sources.tables import MESSAGES_SCHEMA, table_path

MAX_RECORDS_PER_TRIGGER = 10_000
#: A stored table is read in batches of so many bytes: their number does not depend on how
#: many files it has, and a batch holds enough of them for all cores.
TABLE_BYTES_PER_TRIGGER = 512 << 20
DEFAULT_TOPIC = "sensor-reading"


@dataclass(frozen=True)
class Topic:
    """Where a stream of messages comes from.

    ``bootstrap`` set: a Kafka topic list (comma-separated ``topics``).
    Otherwise ``folder`` holds Parquet files with the messages schema; a
    ``pattern`` picks files inside it (one file per arrival, read in name order). A trigger
    takes ``files_per_trigger`` files, or ``bytes_per_trigger`` of them; with neither, all
    that have arrived.
    """
    topics: str = DEFAULT_TOPIC
    bootstrap: str | None = None
    folder: str | None = None
    pattern: str | None = None
    schema: str = MESSAGES_SCHEMA
    files_per_trigger: int | None = 1
    bytes_per_trigger: int | None = None


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remembered(spark: SparkSession, checkpoint: str, name: str,
               first: Callable[[], list[str]]) -> DataFrame:
    """Lines (column value) fixed at a query's first start and kept in its
    checkpoint folder, so that a restarted query sees the same ones."""
    marker = f"{checkpoint.rstrip('/')}/{name}"
    fs, path = _hadoop(spark, marker)
    if not fs.exists(path):
        attempt = f"{marker}-{uuid.uuid4().hex[:8]}"
        spark.createDataFrame([(v,) for v in first()], "value string").write.text(attempt)
        fs.rename(_hadoop(spark, attempt)[1], path)
    return spark.read.text(marker)


def writer_id(spark: SparkSession, checkpoint: str) -> str:
    """The name under which a query writes to shared tables and topics. It survives
    restarts; a query with a new checkpoint numbers its batches anew and gets
    another one."""
    return remembered(spark, checkpoint, "writer-id", lambda: [f"w{uuid.uuid4().hex}"]).first()[0]


def _files_at_start(spark: SparkSession, source: Topic, checkpoint: str) -> DataFrame:
    """Names of the folder's files when the query first started."""
    def present() -> list[str]:
        fs, glob = _hadoop(spark, f"{source.folder.rstrip('/')}/{source.pattern or '*'}")
        return [f.getPath().getName() for f in fs.globStatus(glob) or []]
    return remembered(spark, checkpoint, "files-at-start", present)


def read_stream(spark: SparkSession, source: Topic, start: str = "latest",
                max_records: int = MAX_RECORDS_PER_TRIGGER,
                checkpoint: str | None = None) -> DataFrame:
    """A streaming messages DataFrame.

    Kafka honours ``start`` (earliest/latest) and caps each trigger at
    ``max_records``; a folder source reads whole files in order, as many at a time
    as the topic's own caps allow. For a folder, ``latest`` (with the query's
    ``checkpoint``) skips the files present when the query first started.
    """
    if source.bootstrap:
        df = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", source.bootstrap)
              .option("subscribe", source.topics)
              .option("startingOffsets", start)
              .option("maxOffsetsPerTrigger", max_records).load())
        return df.select(F.col("key").cast("string"), F.col("value").cast("string"),
                         "topic", "partition", "offset", "timestamp")
    limits = {"maxFilesPerTrigger": source.files_per_trigger, "maxBytesPerTrigger": source.bytes_per_trigger}
    reader = spark.readStream.schema(source.schema).options(**{k: v for k, v in limits.items() if v})
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    df = reader.parquet(source.folder)
    if start == "latest" and checkpoint:
        old = _files_at_start(spark, source, checkpoint).select(F.col("value").alias("_file"))
        df = (df.withColumn("_file", F.url_decode("_metadata.file_name"))
              .join(old, "_file", "left_anti").drop("_file"))
    if "topic" in df.columns and source.topics:
        wanted = [t.strip() for t in source.topics.split(",")]
        df = df.where(F.col("topic").isin(*wanted))
    return df


def with_trigger(writer: DataStreamWriter, interval: str | None, once: bool) -> DataStreamWriter:
    """``once`` runs to the end of the available input and stops (availableNow);
    otherwise a processing-time trigger every ``interval``."""
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def run(writer: DataStreamWriter, once: bool):
    """Start the query; with ``once`` wait until it has consumed all input."""
    q = writer.start()
    if once:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def require_checkpoint(spark: SparkSession, checkpoint: str) -> None:
    """Refuse to start without a previous run's checkpoint (start = 'none')."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/offsets")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise RuntimeError(f"no checkpoint at {checkpoint}: start='none' needs one")


def files_topic(spark: SparkSession, folder: str, table: str, schema: str = MESSAGES_SCHEMA,
                topics: str | None = DEFAULT_TOPIC,
                bytes_per_trigger: int | None = TABLE_BYTES_PER_TRIGGER) -> Topic:
    """The stored table ``<folder>/<table>.parquet``, one file or a folder of them, read as a topic."""
    fs, path = _hadoop(spark, table_path(folder, table))
    many = fs.getFileStatus(path).isDirectory()
    return Topic(topics=topics or "", folder=table_path(folder, table) if many else folder,
                 pattern=None if many else path.getName(), schema=schema,
                 files_per_trigger=None, bytes_per_trigger=bytes_per_trigger)
