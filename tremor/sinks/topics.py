"""Publishing keyed text records to topics.

A topic target is either a Kafka bootstrap (``kafka://host:port``) or a
folder; folder topics hold Parquet files with the messages schema, one
sub-folder per writer and batch so that a retried batch overwrites itself and
nothing else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.delimited import join_fields
from ..functions.keys import key_or_absent

ACCELEROMETER_TOPIC = "sensor-reading-accelerometer"
FORECAST_TOPIC = "data-analytics"
DUMP_TOPIC = "dump"
# Header record of the per-second dump, sent with an empty key.
DUMP_HEADER = "timestamp ; year ; month ; day ; hour ; minute ; second ; deviceid ; z_average"


def publish_messages(messages: DataFrame) -> DataFrame:
    """Records passed on unvalidated; an absent key becomes '(none)'."""
    return messages.select("partition", "offset", key_or_absent(F.col("key")).alias("key"), "value")


def accelerometer_feed_columns() -> list:
    """Key and value columns of ``ms ; device ; x ; y ; z`` lines keyed by device."""
    return [F.col("deviceid").alias("key"),
            join_fields(F.unix_millis("date").cast("string"), F.col("deviceid"),
                        F.col("x").cast("string"), F.col("y").cast("string"),
                        F.col("z").cast("string")).alias("value")]


def accelerometer_feed_lines(rows: DataFrame) -> DataFrame:
    """(key, value) lines ``ms ; device ; x ; y ; z`` keyed by device."""
    return rows.select(*accelerometer_feed_columns())


def forecast_lines(forecasts: DataFrame) -> DataFrame:
    """(key, value) lines ``ms ; device ; v1 ; ... ; vn`` keyed by device."""
    values = F.array_join(F.transform("values", lambda v: v.cast("string")), " ; ")
    line = F.when(F.size("values") > 0,
                  join_fields(F.col("timestamp").cast("string"), F.col("deviceid"), values)
                  ).otherwise(join_fields(F.col("timestamp").cast("string"), F.col("deviceid")))
    return forecasts.select(F.col("deviceid").alias("key"), line.alias("value"))


def second_mean_lines(means: DataFrame) -> DataFrame:
    """The per-second dump: one record per (deviceid, second) plus the header.

    Columns deviceid, second, key, value, z_average; the header has key ''.
    """
    sec = F.col("t")
    # Date parts of the UTC wall clock, whatever the session time zone.
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), sec.cast("timestamp_ntz"))
    value = join_fields(*[c.cast("string") for c in (
        F.unix_millis(sec), F.year(utc), F.month(utc), F.dayofmonth(utc), F.hour(utc),
        F.minute(utc), F.second(utc))], F.col("deviceid"), F.col("value").cast("string"))
    rows = means.select("deviceid", sec.alias("second"), F.col("deviceid").alias("key"),
                        value.alias("value"), F.col("value").alias("z_average"))
    header = means.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("deviceid"), F.lit(None).cast("timestamp").alias("second"),
        F.lit("").alias("key"), F.lit(DUMP_HEADER).alias("value"),
        F.lit(None).cast("double").alias("z_average"))
    return rows.unionByName(header)


def write_topic(records: DataFrame, target: str, topic: str, batch_id: int | None = None,
                writer: str = "job") -> None:
    """Append (key, value) records to a topic.

    ``kafka://bootstrap`` publishes through the Kafka sink; any other target is
    a folder. There a record gets its arrival time, an offset that grows with it and a
    partition of its writer, so that two writers never share both; a numbered batch replaces only an earlier attempt of its own writer, and
    records without a batch number are always added.
    """
    recs = records.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if target.startswith("kafka://"):
        (recs.write.format("kafka")
         .option("kafka.bootstrap.servers", target[len("kafka://"):])
         .option("topic", topic).save())
        return
    if batch_id is None:
        writer, batch_id = uuid.uuid4().hex, 0
    row = F.monotonically_increasing_id()
    (recs.select("key", "value", F.lit(topic).alias("topic"),
                 F.pmod(F.hash(F.lit(writer), F.shiftright(row, 33)), F.lit((1 << 31) - 1)).alias("partition"),
                 (F.unix_millis(F.current_timestamp()) * (1 << 20)
                  + row.bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
                 F.current_timestamp().alias("timestamp"))
     .write.mode("overwrite")
     .parquet(f"{target.rstrip('/')}/{topic}/writer={writer}/batch={batch_id}"))
