"""A table of per-minute figures of every sensor field, kept current as readings arrive.

The table is a folder per hour. A batch merges its readings into the hours they belong to,
however old, and writes those hours anew under its own batch number; readers take the
latest version of each hour. A repeated batch starts from the versions before it, so it
gives the same rows again.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import payload_time
from ..operators import ingest as I
from ..operators.sensors import SENSORS
from ..sinks.replaced import Replaced
from ..sinks.tables import file_system
from .ingest import route_rows
from .runner import Topic, read_stream, run, with_trigger

INTERVAL = "40 seconds"
KEYS = ["deviceid", "sensortype", "field", "minute"]
SCHEMA = ("deviceid string, sensortype string, field string, minute timestamp, n bigint, "
          "total double, lowest double, highest double, hour string, version bigint")
VERSION_FOLDER = re.compile(r"/hour=([^/]*)/version=(\d+)$")


def field_values(messages: DataFrame) -> DataFrame:
    """(deviceid, sensortype, field, minute, value) of every number in valid readings.

    Accelerometer and barometer readings are timed by their record, all others by their
    payload date; those with a date of another form are left out.
    """
    rows = route_rows(I.with_type(I.explode_readings(I.filter_valid_keys(messages))), current=False)
    names = sorted({f.column for s in SENSORS for f in s.fields if f.kind == "number"})
    kinds = F.create_map(*[F.lit(x) for s in SENSORS for x in (s.table, s.type_name)])
    values = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in names])
    time = F.coalesce("recorded", payload_time(F.col("date")))
    return rows.select(
        "deviceid", F.element_at(kinds, F.col("table")).alias("sensortype"),
        F.date_trunc("minute", time).alias("minute"),
        F.inline(F.filter(values, lambda v: v["value"].isNotNull()))).where("minute IS NOT NULL")


def figures(values: DataFrame) -> DataFrame:
    return values.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"),
        F.min("value").alias("lowest"), F.max("value").alias("highest"))


def versions(spark: SparkSession, table: str, before: int | None = None) -> dict[str, tuple[int, str]]:
    """The latest version and its folder of each hour, of batches ``before`` a number."""
    fs, pattern = file_system(spark, f"{table}/hour=*/version=*")
    latest: dict[str, tuple[int, str]] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().toString()
        hour, version = VERSION_FOLDER.search(folder).groups()
        if (before is None or int(version) < before) and int(version) >= latest.get(hour, (0, ""))[0]:
            latest[hour] = int(version), folder
    return latest


def read_hours(spark: SparkSession, table: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).option("basePath", table).parquet(*folders)


class Dashboard:
    """The table as one running job writes it. Versions that it has replaced itself are
    removed; other files are left alone."""

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table
        self.written: dict[str, int] = {}
        self.replaced = Replaced(spark)

    def update(self, messages: DataFrame, batch_id: int) -> None:
        """Merge the readings of one batch into their hours."""
        hour = F.date_format("minute", "yyyy-MM-dd-HH").alias("hour")
        new = figures(field_values(messages)).select("*", hour).persist()
        try:
            hours = [r.hour for r in new.select("hour").distinct().collect()]
            before = versions(self.spark, self.table, batch_id)
            old = {h: before[h] for h in hours if h in before}
            kept = read_hours(messages.sparkSession, self.table, [f for _, f in old.values()])
            merged = new.unionByName(kept.drop("version")).groupBy(*KEYS, "hour").agg(
                F.sum("n").alias("n"), F.sum("total").alias("total"),
                F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
            (merged.withColumn("version", F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour", "version").parquet(self.table))
        finally:
            new.unpersist()
        self.replaced.add(batch_id, *[f for h, (v, f) in old.items() if self.written.get(h) == v])
        self.written |= dict.fromkeys(hours, batch_id)


def sensor_dashboard(spark: SparkSession, source: Topic, table: str, checkpoint: str,
                     start: str = "latest", interval: str = INTERVAL, once: bool = False):
    """Keep the dashboard at ``table`` current from the raw topic.

    The stream's state remembers which records have been counted, so a record that is
    delivered again, in whatever batch, changes nothing. It grows by some bytes per record.
    """
    records = I.filter_valid_keys(read_stream(spark, source, start, checkpoint=checkpoint))
    board = Dashboard(spark, table)
    w = (records.dropDuplicates(I.RECORD).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(board.update))
    return run(with_trigger(w, interval, once), once)


def read_dashboard(spark: SparkSession, table: str) -> DataFrame:
    """(deviceid, sensortype, field, minute, n, mean, lowest, highest), the latest figures."""
    rows = read_hours(spark, table, [f for _, f in versions(spark, table).values()])
    return rows.select(*KEYS, "n", (F.col("total") / F.col("n")).alias("mean"), "lowest", "highest")
