"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGES_SCHEMA = ("key string, value string, topic string, partition int, "
                   "offset bigint, timestamp timestamp")
HISTORY_SCHEMA = ("deviceid string, date timestamp, x double, y double, z double, "
                  "arrival_partition int, arrival_offset bigint, arrival_pos int")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def scan_sensor_table(history: DataFrame, device: str | None = None) -> DataFrame:
    """Every stored accelerometer row, or only one device's (exact match).

    The device predicate is a plain column comparison, so it reaches the
    Parquet scan as a pushed filter and row groups of other devices are skipped.
    """
    rows = history if device is None else history.where(F.col("deviceid") == F.lit(device))
    return rows.select("deviceid", "date", "x", "y", "z",
                       F.col("arrival_partition").alias("partition"),
                       F.col("arrival_offset").alias("offset"),
                       F.col("arrival_pos").alias("pos"))
