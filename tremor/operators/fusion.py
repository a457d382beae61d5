"""Joining readings of several sensors of one phone by time.

Every gyro reading takes the latest accelerometer and magnetometer readings that are not
older than a maximum age. All readings of a device in one minute are sorted together;
readings near the end of a minute are also copied to the next one. So no reading is
compared with more than its own minute, however many a device sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import number_at, payload_time, string_at
from .ingest import ARRIVAL, explode_readings, filter_valid_keys, reading_type

MAX_AGE_MS = 1000
PIECE_MS = 60_000


def timed_xyz(messages: DataFrame, *types: str) -> DataFrame:
    """(deviceid, type, ms, x, y, z) and the arrival of three-axis readings with a payload
    date, each arrival once. The payloads are parsed once for all types."""
    readings = explode_readings(filter_valid_keys(messages)).withColumn("type", reading_type())
    rows = readings.where(F.col("type").isin(*types)).select(
        F.col("key").alias("deviceid"), "type",
        F.unix_millis(payload_time(string_at("reading", "$.date"))).alias("ms"),
        *[number_at("reading", f"$.{c}").alias(c) for c in "xyz"], *ARRIVAL)
    return rows.dropna(subset=["ms", "x", "y", "z"]).dropDuplicates(ARRIVAL)


def fuse_motion(readings: DataFrame, max_age_ms: int = MAX_AGE_MS) -> DataFrame:
    """One row per gyro reading of ``timed_xyz``, with the device's latest accelerometer
    (ax, ay, az) and magnetometer (mx, my, mz) reading of the last ``max_age_ms``.

    Of readings with the same time the last arrival counts. Without any, the columns are NULL.
    """
    piece = lambda ms: F.floor(ms / max(PIECE_MS, max_age_ms))
    gyro = F.col("type") == "Gyro"
    until = F.when(gyro, F.col("ms")).otherwise(F.col("ms") + max_age_ms)
    pieces = readings.withColumns({
        "_gyro": gyro, "_piece": F.explode(F.sequence(piece(F.col("ms")), piece(until)))})
    so_far = (Window.partitionBy("deviceid", "_piece").orderBy("ms", "_gyro", *ARRIVAL)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def latest(type_name: str) -> Column:
        reading = F.when(F.col("type") == type_name, F.struct("ms", "x", "y", "z"))
        return F.last(reading, ignorenulls=True).over(so_far)

    joined = pieces.withColumns({"a": latest("Accelerometer"), "m": latest("Magnetometer")})
    fresh = lambda r, c: F.when(F.col("ms") - F.col(f"{r}.ms") <= max_age_ms, F.col(f"{r}.{c}"))
    return joined.where("_gyro").select(
        *ARRIVAL, "deviceid", F.timestamp_millis("ms").alias("t"),
        *[F.col(c).alias(f"g{c}") for c in "xyz"],
        *[fresh(r, c).alias(f"{r}{c}") for r in "am" for c in "xyz"])
