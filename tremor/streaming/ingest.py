"""Streaming ingest: routing to the sensor tables, backfills, current values,
the accelerometer feed, archiving, totals, forwarding and plain subscription."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import number_at, text_at
from ..operators import ingest as I
from ..operators.sensors import BATTERY, GYRO, SENSORS, Sensor, sensor as sensor_by_type
from ..operators.stats import message_totals
from ..operators.tables import UNIFIED_DATE_FORMAT, UNIFIED_TABLE, XYZ_TYPES, utc_text
from ..sinks import tables as T
from ..sinks.archive import write_archive_batch
from ..sinks.compaction import Compactor
from ..sinks.http import Sender, forward_requests, send_all, urllib_sender
from ..sinks.topics import ACCELEROMETER_TOPIC, accelerometer_feed_columns, publish_messages, write_topic
from .runner import Topic, read_stream, require_checkpoint, run, with_trigger, writer_id

ROUTE_INTERVAL = "40 seconds"
BACKFILL_INTERVAL = "30 seconds"
CURRENT_INTERVAL = "10 seconds"
ARCHIVE_INTERVAL = "30 seconds"
FEED_BATCH = "40 seconds"
FEED_TAKE = 100


def route_rows(readings: DataFrame, sensors: tuple[Sensor, ...] = SENSORS,
               current: bool = True) -> DataFrame:
    """Wide table rows (``sinks.tables`` layout) of every valid reading, in one pass.

    Each wide column is one CASE over the sensor types that carry it, so every
    field is read once per reading; validity is checked on the computed values
    inside a generator, which keeps the optimizer from evaluating the fields a
    second time in a pushed-down filter. A battery reading also feeds the
    current-value table, resolved to the last arrival per device on read.
    """
    t = F.col("type")
    r = "reading"
    values = {"deviceid": F.col("key"), "partition": F.col("partition"),
              "offset": F.col("offset"), "pos": F.col("pos")}
    dated = [s.type_name for s in sensors if s.dated_by_record]
    if dated:
        values["recorded"] = F.when(t.isin(*dated), F.col("timestamp"))
    for s in sensors:
        for f in s.fields:
            getter = number_at if f.kind == "number" else text_at
            cond = t == F.lit(s.type_name)
            prev = values.get(f.column)
            values[f.column] = (F.when(cond, getter(r, f.path)) if prev is None
                                else prev.when(cond, getter(r, f.path)))
    table_of = None
    for s in sensors:
        names = [F.lit(s.table)] + ([F.lit("batterycurrent")] if current and s is BATTERY else [])
        cond = t == F.lit(s.type_name)
        table_of = F.when(cond, F.array(*names)) if table_of is None else table_of.when(cond, F.array(*names))
    row = F.struct(*[values.get(n, F.lit(None)).cast(ty).alias(n) for n, ty in T.WIDE_FIELDS],
                   table_of.alias("_tables"), t.alias("_type"))

    def complete(e):
        check = None
        for s in sensors:
            need = ["deviceid", "recorded" if s.dated_by_record else "date"] + [
                f.column for f in s.fields if f.column != "date"]
            ok = reduce(lambda a, b: a & b, [e[c].isNotNull() for c in need])
            cond = e["_type"] == F.lit(s.type_name)
            check = F.when(cond, ok) if check is None else check.when(cond, ok)
        return F.coalesce(check, F.lit(False))

    typed = readings.where(t.isin(*[s.type_name for s in sensors]))
    flat = typed.select(F.inline(F.filter(F.array(row), complete)))
    return flat.select(*[n for n, _ in T.WIDE_FIELDS], F.explode("_tables").alias("table"))


def route_batch(batch: DataFrame, batch_id: int, root: str, namespace: str = T.NAMESPACE,
                sensors: tuple[Sensor, ...] = SENSORS, current: bool = True,
                quarantine: bool = False, writer: str = "job") -> None:
    """Parse one micro-batch once and upsert every sensor table from it in one write.

    With ``quarantine`` the batch's rejects (with reasons) are also written to
    ``<namespace>/quarantine/writer=<w>/batch=<id>``; that reads the payloads a second time.
    """
    readings = I.with_type(I.explode_readings(I.filter_valid_keys(batch)))
    T.write_wide(route_rows(readings, sensors, current), root, batch_id, namespace, writer)
    if quarantine:
        (I.rejected_readings(batch).write.mode("overwrite")
         .parquet(f"{T.namespace_path(root, namespace)}/quarantine/writer={writer}/batch={batch_id}"))


def route_sensors(spark: SparkSession, source: Topic, root: str, checkpoint: str,
                  namespace: str = T.NAMESPACE, start: str = "latest",
                  interval: str = ROUTE_INTERVAL, quarantine: bool = False, once: bool = False,
                  compactor: Compactor | None = None):
    """Main ingest: filter keys, parse once, write eight types to nine tables
    (and the rejects to a quarantine table when asked). A ``compactor`` merges the
    files of finished batches from time to time."""
    T.ensure_sensor_tables(spark, root, namespace, T.ROUTED_TABLES)
    stream = read_stream(spark, source, start, checkpoint=checkpoint)
    writer = writer_id(spark, checkpoint)

    def store(batch: DataFrame, batch_id: int) -> None:
        route_batch(batch, batch_id, root, namespace, quarantine=quarantine, writer=writer)
        if compactor:
            compactor.wrote(writer, batch_id)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return run(with_trigger(w, interval, once), once)


def unified_rows(messages: DataFrame) -> DataFrame:
    """Rows of the unified x/y/z table, from one pass over the payloads."""
    sensors = {s.table: s for s in SENSORS if s.type_name in XYZ_TYPES}
    readings = I.with_type(I.explode_readings(I.filter_valid_keys(messages)))
    wide = route_rows(readings, tuple(sensors.values()), current=False)
    kind = F.element_at(F.create_map(*[F.lit(x) for t, s in sensors.items() for x in (t, s.type_name)]),
                        F.col("table"))
    date = F.coalesce("date", utc_text(F.col("recorded"), UNIFIED_DATE_FORMAT))
    return wide.withColumns({"sensortype": kind, "date": date}).select(*T.table_columns(UNIFIED_TABLE))


def quarantined(spark: SparkSession, root: str, namespace: str = T.NAMESPACE) -> DataFrame:
    """Rejects written by routing, each (partition, offset, pos) once."""
    q = spark.read.schema("partition int, offset bigint, pos int, key string, reason string, writer string, batch bigint")
    return q.parquet(f"{T.namespace_path(root, namespace)}/quarantine").drop("writer", "batch").dropDuplicates(
        ["partition", "offset", "pos"])


def table_counts(spark: SparkSession, root: str, tables=T.ROUTED_TABLES,
                 namespace: str = T.NAMESPACE) -> DataFrame:
    """(table_name, rows, devices) of each stored table as resolved on read."""
    return T.stored_counts(spark, root, tables, namespace)


def backfill_sensor(spark: SparkSession, source: Topic, type_name: str, root: str,
                    checkpoint: str, namespace: str = T.NAMESPACE,
                    interval: str = BACKFILL_INTERVAL, once: bool = False):
    """Reload one sensor's history table from the earliest offset."""
    s = sensor_by_type(type_name)
    T.ensure_sensor_tables(spark, root, namespace, (s.table,))
    stream = read_stream(spark, source, "earliest")
    writer = writer_id(spark, checkpoint)
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: route_batch(df, bid, root, namespace, (s,), current=False,
                                                 writer=writer)))
    return run(with_trigger(w, interval, once), once)


def track_current(spark: SparkSession, source: Topic, type_name: str, root: str,
                  checkpoint: str, namespace: str = T.NAMESPACE, start: str = "latest",
                  interval: str = CURRENT_INTERVAL, once: bool = False):
    """Keep a current-value table (battery or gyro) fresh.

    A streaming ``max_by`` per device in update mode: each trigger writes only
    the devices that changed; the table resolves by arrival on read.
    """
    s = sensor_by_type(type_name)
    table = {BATTERY.type_name: "batterycurrent", GYRO.type_name: "gyrocurrent"}[s.type_name]
    T.ensure_sensor_tables(spark, root, namespace, (table,))
    stream = read_stream(spark, source, start, checkpoint=checkpoint)
    rows = I.extract(I.explode_readings(I.filter_valid_keys(stream)), s)
    cols = [c for c in rows.columns if c != "deviceid"]
    latest = (rows.groupBy("deviceid")
              .agg(F.max_by(F.struct(*cols), F.struct(*I.ARRIVAL)).alias("_b"))
              .select("deviceid", *[F.col(f"_b.{c}").alias(c) for c in cols]))
    writer = writer_id(spark, checkpoint)
    w = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: T.write_batch(df, root, table, bid, namespace,
                                                    writer)))
    return run(with_trigger(w, interval, once), once)


def feed_candidates(rows: DataFrame, window: str = FEED_BATCH, take: int | None = FEED_TAKE) -> DataFrame:
    """Per tumbling window of record time, the ``take`` readings with the smallest
    arrival (all of them when ``take`` is None). Ranked first inside (window,
    topic partition) and then among those candidates, so no window is sorted
    whole in one task."""
    from pyspark.sql import Window
    r = rows.withColumn("batch_start", F.window("date", window)["start"])
    if take is None:
        return r
    first = Window.partitionBy("batch_start", "partition").orderBy("offset", "pos")
    cand = r.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= take).drop("_r")
    final = Window.partitionBy("batch_start").orderBy(*I.ARRIVAL)
    return cand.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= take).drop("_r")


def feed_records(taken: DataFrame) -> DataFrame:
    return taken.select("batch_start", "partition", "offset", "pos", *accelerometer_feed_columns())


CANDIDATES = ("batch_start timestamp, partition int, offset bigint, pos int, key string, value string, "
              "writer string, batch bigint")


def candidates_path(feed_target: str) -> str:
    return f"{feed_target.rstrip('/')}/feed-candidates"


def still_free(candidates: DataFrame, writer: str, batch_id: int) -> DataFrame:
    """A batch's candidates that its windows still have room for. Earlier batches took as
    many as they had, so their candidates tell how much room is left."""
    from pyspark.sql import Window
    mine = candidates.where((F.col("writer") == writer) & (F.col("batch") <= batch_id))
    place = F.row_number().over(Window.partitionBy("batch_start").orderBy("batch", *I.ARRIVAL))
    now = mine.where(F.col("batch") == batch_id).select("batch_start").distinct()
    return (mine.join(now, "batch_start", "left_semi").withColumn("_place", place)
            .where((F.col("_place") <= FEED_TAKE) & (F.col("batch") == batch_id)))


def store_and_feed_batch(batch: DataFrame, batch_id: int, root: str, feed_target: str,
                         namespace: str = T.NAMESPACE, writer: str = "job") -> None:
    rows = I.extract(I.explode_readings(I.filter_valid_keys(batch)), "Accelerometer")
    rows = rows.dropDuplicates(I.ARRIVAL).persist()
    try:
        T.write_batch(rows, root, "accelerometer", batch_id, namespace, writer)
        candidates = candidates_path(feed_target)
        found = feed_records(feed_candidates(rows))
        found.write.mode("overwrite").parquet(f"{candidates}/writer={writer}/batch={batch_id}")
        new = still_free(rows.sparkSession.read.schema(CANDIDATES).parquet(candidates), writer, batch_id)
        write_topic(new, feed_target, ACCELEROMETER_TOPIC, batch_id, writer)
    finally:
        rows.unpersist()


def store_and_feed_accelerometer(spark: SparkSession, source: Topic, root: str, feed_target: str,
                                 checkpoint: str, namespace: str = T.NAMESPACE,
                                 start: str = "latest", interval: str = FEED_BATCH,
                                 max_records: int = 10_000, once: bool = False):
    """Store every accelerometer reading and publish the first 100 of each
    40-second batch as ``ms ; device ; x ; y ; z`` lines keyed by device."""
    T.ensure_sensor_tables(spark, root, namespace, ("accelerometer",))
    stream = read_stream(spark, source, start, max_records, checkpoint)
    writer = writer_id(spark, checkpoint)
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: store_and_feed_batch(df, bid, root, feed_target, namespace,
                                                          writer)))
    return run(with_trigger(w, interval, once), once)


def published_feed(spark: SparkSession, feed_target: str) -> DataFrame:
    """The published feed: per window the first 100 by arrival over all batches."""
    from pyspark.sql import Window
    recs = spark.read.schema(CANDIDATES).parquet(candidates_path(feed_target)).drop("writer", "batch")
    recs = recs.dropDuplicates(I.ARRIVAL)
    w = Window.partitionBy("batch_start").orderBy(*I.ARRIVAL)
    return recs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= FEED_TAKE).drop("_r")


def archive_batch(batch: DataFrame, batch_id: int, root: str, index: str) -> None:
    """One backup file per non-empty batch plus an index row per archived record.

    ``_started`` is the batch's start, which a retry keeps, and names its folder.
    """
    started = batch.select(F.unix_millis("_started")).first()
    if started is None:
        return
    now = datetime.fromtimestamp(started[0] / 1000, timezone.utc)
    write_archive_batch(I.once_per_record(batch.drop("_started")), root, batch_id, now, index)


def archive_messages(spark: SparkSession, source: Topic, root: str, index: str,
                     checkpoint: str, start: str = "latest",
                     interval: str = ARCHIVE_INTERVAL, once: bool = False):
    """Back up every raw record, unfiltered, as one JSON array per batch."""
    stream = read_stream(spark, source, start, checkpoint=checkpoint)
    stream = stream.withColumn("_started", F.current_timestamp())
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: archive_batch(df, bid, root, index)))
    return run(with_trigger(w, interval, once), once)


def message_totals_stream(spark: SparkSession, source: Topic, out: str, checkpoint: str,
                          start: str = "latest", interval: str = CURRENT_INTERVAL,
                          once: bool = False):
    """Running (messages, chars) over every record, in complete mode."""
    totals = message_totals(read_stream(spark, source, start, checkpoint=checkpoint))
    w = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(out)))
    return run(with_trigger(w, interval, once), once)


def read_messages(spark: SparkSession, source: Topic, out: str, checkpoint: str,
                  start: str = "latest", interval: str = CURRENT_INTERVAL, once: bool = False):
    """Subscribe and land every record unchanged, one folder per batch.

    ``start`` is earliest, latest or none (resume only: fails without a checkpoint).
    """
    if start == "none":
        # Resuming: the checkpoint alone decides where reading continues.
        require_checkpoint(spark, checkpoint)
        start = "earliest"
    stream = read_stream(spark, source, start, checkpoint=checkpoint)
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={bid}")))
    return run(with_trigger(w, interval, once), once)


def landed_messages(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Landed records, each (partition, offset) once."""
    df = spark.read.schema(schema + ", batch bigint").parquet(out).drop("batch")
    return I.once_per_record(df)


def forward_batch(batch: DataFrame, batch_id: int, endpoint: str, user: str, password: str,
                  counts: str, sender: Sender) -> None:
    sent = send_all(forward_requests(I.once_per_record(batch), endpoint), user, password, sender)
    (sent.agg(F.lit(batch_id).alias("batch_id"), F.count(F.lit(1)).alias("acknowledged"))
     .write.mode("overwrite").parquet(f"{counts.rstrip('/')}/batch={batch_id}"))


def forward_messages(spark: SparkSession, source: Topic, endpoint: str, user: str, password: str,
                     counts: str, checkpoint: str, start: str = "latest",
                     interval: str = CURRENT_INTERVAL, sender: Sender = urllib_sender,
                     once: bool = False):
    """POST each valid-key record to ``endpoint/<key>``; count acknowledged
    requests per batch. A failed request fails the batch (at least once)."""
    stream = read_stream(spark, source, start, checkpoint=checkpoint)
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: forward_batch(df, bid, endpoint, user, password, counts, sender)))
    return run(with_trigger(w, interval, once), once)


def count_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    (batch.agg(F.lit(batch_id).cast("bigint").alias("batch_id"), F.count(F.lit(1)).alias("records"),
               F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
     .write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch={batch_id}"))


def batch_counts_stream(spark: SparkSession, source: Topic, out: str, checkpoint: str,
                        start: str = "latest", interval: str = ARCHIVE_INTERVAL, once: bool = False):
    """Report the number of records of each micro-batch as it completes."""
    stream = read_stream(spark, source, start, checkpoint=checkpoint)
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: count_batch(df, bid, out)))
    return run(with_trigger(w, interval, once), once)


def publish_batch(batch: DataFrame, batch_id: int, target: str, topic: str, writer: str) -> None:
    recs = publish_messages(I.once_per_record(batch))
    write_topic(recs.select("key", "value"), target, topic, batch_id, writer)


def publish_stream(spark: SparkSession, source: Topic, target: str, topic: str, checkpoint: str,
                   start: str = "latest", interval: str = CURRENT_INTERVAL,
                   log_only: bool = False, once: bool = False):
    """Mirror raw records to another topic unvalidated (an absent key becomes
    '(none)'); with ``log_only`` the records are only printed by the driver's
    console sink."""
    stream = read_stream(spark, source, start, checkpoint=checkpoint)
    if log_only:
        w = (publish_messages(stream).writeStream.format("console").option("truncate", False)
             .option("checkpointLocation", checkpoint))
    else:
        writer = writer_id(spark, checkpoint)
        w = (stream.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, bid: publish_batch(df, bid, target, topic,
                                                       writer)))
    return run(with_trigger(w, interval, once), once)
