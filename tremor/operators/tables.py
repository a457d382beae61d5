"""Stored sensor tables: keyed upserts resolved by arrival, current values,
history ranks and the unified x/y/z table.

A history table is keyed by (deviceid, date); the reading with the greatest
arrival (partition, offset, pos) wins, so replays and retried batches change
nothing. Record-dated tables (accelerometer, barometer) carry the arrival in
their key, so only exact replays collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import PAYLOAD_DATE_FORMAT
from .ingest import ARRIVAL
from .ranking import positions
from .sensors import BY_TABLE, CURRENT_TABLES, Sensor

XYZ_TYPES = ("Accelerometer", "Gyro", "Magnetometer")
UNIFIED_TABLE = "sensorreading_by_device_sensortype"
# Text form of a record timestamp in the unified table (UTC).
UNIFIED_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def arrival_order() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the one with the greatest arrival. A partial aggregate,
    so a hot key is reduced map-side before the exchange."""
    others = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*others), arrival_order()).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def table_keys(table: str) -> list[str] | None:
    """Key columns of a stored table; None when the arrival is the key."""
    if table in CURRENT_TABLES:
        return ["deviceid"]
    sensor: Sensor | None = BY_TABLE.get(table)
    if sensor is None:
        raise ValueError(f"unknown table {table!r}")
    return None if sensor.keyed_by_arrival else ["deviceid", "date"]


def resolve(rows: DataFrame, table: str) -> DataFrame:
    """The table's content after upserting ``rows`` in any order and batching."""
    keys = table_keys(table)
    cols = [c for c in rows.columns if c != "batch"]
    rows = rows.select(*cols)
    if keys is None:
        return rows.dropDuplicates(ARRIVAL)
    return latest_per_key(rows, keys).select(*cols)


def current_values(rows: DataFrame) -> DataFrame:
    """Each device's last written reading, whatever its date."""
    return latest_per_key(rows, ["deviceid"]).select(*rows.columns)


def device_history(rows: DataFrame, prefix_length: int = 13) -> DataFrame:
    """Rank each device's rows newest first by the date text, byte-wise.

    Pieces are the first ``prefix_length`` characters of the date (the hour of
    an ISO date), which order the same way as whole texts.
    """
    bucket = F.substring("date", 1, prefix_length)
    ranked = positions(rows, ["deviceid"], [F.col("date").desc()], bucket,
                       name="rank", descending=True)
    return ranked.select("deviceid", F.col("rank").cast("int").alias("rank"),
                         "date", "x", "y", "z")


def utc_text(ts: Column, fmt: str) -> Column:
    """A timestamp rendered as UTC wall-clock text, whatever the session zone."""
    local = ts.cast("timestamp_ntz")
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), local), fmt)


def unify_xyz_readings(accelerometer: DataFrame, gyro: DataFrame,
                       magnetometer: DataFrame) -> DataFrame:
    """One x/y/z table keyed (deviceid, sensortype, date).

    Accelerometer readings are dated by their record timestamp as text and
    all kept; gyro and magnetometer readings keep the last arrival per date.
    """
    cols = ["sensortype", *ARRIVAL, "deviceid", "date", "x", "y", "z"]
    acc = (accelerometer.dropDuplicates(ARRIVAL)
           .select(F.lit("Accelerometer").alias("sensortype"), *ARRIVAL, "deviceid",
                   utc_text(F.col("date"), UNIFIED_DATE_FORMAT).alias("date"),
                   "x", "y", "z"))
    keyed = [f.select(F.lit(t).alias("sensortype"), *cols[1:])
             for t, f in (("Gyro", gyro), ("Magnetometer", magnetometer))]
    other = latest_per_key(keyed[0].unionByName(keyed[1]),
                           ["deviceid", "sensortype", "date"]).select(*cols)
    return acc.select(*cols).unionByName(other)


def battery_drain(history: DataFrame) -> DataFrame:
    """Per device: how fast the battery level falls, from the battery history.

    (deviceid, readings, first, last, first_level, last_level, drain_per_hour):
    readings with a readable payload date; drain_per_hour is minus the
    least-squares slope of level over time, per hour (NULL with fewer than two
    distinct times). One partial aggregate per device.
    """
    taken = F.try_to_timestamp(F.col("date"), F.lit(PAYLOAD_DATE_FORMAT))
    r = history.select("deviceid", taken.alias("_t"), F.col("batterylevel").alias("_y")).where(
        F.col("_t").isNotNull())
    x = F.unix_micros("_t") / F.lit(1_000_000.0)
    return r.groupBy("deviceid").agg(
        F.count(F.lit(1)).alias("readings"), F.min("_t").alias("first"), F.max("_t").alias("last"),
        F.min_by("_y", "_t").alias("first_level"), F.max_by("_y", "_t").alias("last_level"),
        (-F.regr_slope(F.col("_y"), x) * F.lit(3600.0)).alias("drain_per_hour"))
