"""Batch and speed layers side by side: latest forecasts, their expansion over
time, layer coverage, the 0.4/0.6 blend, the combined view and the overview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .speed import forecast_trend, trend_rows, trend_stats

# Blend weights of the batch forecast and the speed-layer reading.
BATCH_WEIGHT = 0.4
SPEED_WEIGHT = 0.6


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Each device's last arrived valid forecast (greatest record time,
    partition, offset), even if its forecast timestamp is older."""
    v = forecasts.where("valid")
    best = F.max_by(F.struct("timestamp", "values", "partition", "offset"),
                    F.struct("arrived", "partition", "offset"))
    return (v.groupBy("deviceid").agg(best.alias("_b"))
            .select("_b.timestamp", "deviceid", "_b.values", "_b.partition", "_b.offset"))


def expand_forecasts(latest: DataFrame, first_step: int = 0) -> DataFrame:
    """(deviceid, step, t, value): value i (from 0) at forecast ms + 1000*(i + first_step).

    With the default the first value falls on the forecast timestamp itself;
    ``first_step=1`` puts it one second later, where a forecast of the next
    seconds belongs.
    """
    return (latest.select("deviceid", "timestamp", F.posexplode("values").alias("step", "value"))
            .select("deviceid", F.col("step").cast("int").alias("step"),
                    F.timestamp_millis(F.col("timestamp")
                                       + F.lit(1000) * (F.col("step") + F.lit(first_step))).alias("t"),
                    "value"))


def device_coverage(latest: DataFrame, recent: DataFrame) -> DataFrame:
    """(deviceid, coverage): 'batch only', 'speed only' or 'both'."""
    b = latest.select("deviceid", F.lit(True).alias("_b")).distinct()
    s = recent.select("deviceid", F.lit(True).alias("_s")).distinct()
    j = b.join(s, "deviceid", "full_outer")
    label = (F.when(F.col("_b") & F.col("_s"), "both")
             .when(F.col("_b"), "batch only").otherwise("speed only"))
    return j.select("deviceid", label.alias("coverage"))


def _half_up_second(ms):
    return F.floor((ms + F.lit(500)) / F.lit(1000))


def blend_forecasts(latest: DataFrame, recent: DataFrame,
                    batch_weight: float = BATCH_WEIGHT,
                    speed_weight: float = SPEED_WEIGHT) -> DataFrame:
    """(deviceid, t, batch, speed, value) for every batch value and speed reading
    of a device that round half-up to the same second. An equi-join on
    (deviceid, second), so the hot device is spread over its seconds."""
    b = (latest.select("deviceid", "timestamp", F.posexplode("values").alias("i", "batch"))
         .select("deviceid", _half_up_second(F.col("timestamp") + F.lit(1000) * F.col("i")).alias("sec"),
                 "batch"))
    s = recent.select("deviceid", _half_up_second(F.col("ms")).alias("sec"), F.col("z").alias("speed"))
    j = b.join(s, ["deviceid", "sec"])
    return j.select("deviceid", F.timestamp_seconds("sec").alias("t"), "batch", "speed",
                    (F.lit(batch_weight) * F.col("batch") + F.lit(speed_weight) * F.col("speed")).alias("value"))


def combined_forecast(latest: DataFrame, recent: DataFrame) -> DataFrame:
    """(deviceid, t, source, value): the blend where both layers know a device,
    else the batch forecast or the speed-layer trend.

    One full outer join of the per-device batch forecast with the per-device
    trend statistics decides the layer; the blend's equi-join on (deviceid,
    second) only pairs devices present in both layers, so it needs no filter.
    """
    stats = trend_stats(recent)
    per_device = latest.select("deviceid", "timestamp", "values").join(stats, "deviceid", "full_outer")
    blended = (blend_forecasts(latest, recent)
               .select("deviceid", "t", F.lit("both").alias("source"), "value"))
    batch = (expand_forecasts(per_device.where(F.col("n").isNull()))
             .select("deviceid", "t", F.lit("batch").alias("source"), "value"))
    speed = (trend_rows(per_device.where(F.col("timestamp").isNull()))
             .select("deviceid", "t", F.lit("speed").alias("source"), "value"))
    return blended.unionByName(batch).unionByName(speed)


def prediction_overview(latest: DataFrame, recent: DataFrame) -> DataFrame:
    """(section, deviceid, t, value): batch forecasts, trend forecasts and recent readings."""
    batch = expand_forecasts(latest).select(F.lit("batch").alias("section"), "deviceid", "t", "value")
    trend = forecast_trend(recent).select(F.lit("trend").alias("section"), "deviceid", "t", "value")
    rec = recent.select(F.lit("recent").alias("section"), "deviceid",
                        F.timestamp_millis("ms").alias("t"), F.col("z").alias("value"))
    return batch.unionByName(trend).unionByName(rec)
