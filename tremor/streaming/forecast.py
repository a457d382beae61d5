"""Keeping batch forecasts current as the accelerometer table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import arima as A
from ..operators import series as S
from ..sinks.topics import FORECAST_TOPIC, forecast_lines, write_topic
from ..sources.tables import HISTORY_SCHEMA
from .runner import Topic, read_stream, run, with_trigger, writer_id

FORECAST_SCHEMA = "timestamp bigint, deviceid string, values array<double>, fitted boolean"


def refresh_batch(batch: DataFrame, batch_id: int, root: str, target: str,
                  forecaster=None, writer: str = "job") -> None:
    """Keep the new rows, refit over everything received, publish the refit.

    ``forecaster`` (dense series → (deviceid, values)) replaces the built-in
    ARIMA forecast; its rows are published with ``fitted`` NULL.
    """
    if batch.isEmpty():
        return
    spark = batch.sparkSession
    base = root.rstrip("/")
    batch.write.mode("overwrite").parquet(f"{base}/received/batch={batch_id}")
    received = spark.read.schema(HISTORY_SCHEMA + ", batch bigint").parquet(f"{base}/received")
    obs = S.second_means(received.drop("batch")).select("deviceid", "t", "value")
    if forecaster is None:
        forecasts = A.forecast_arima(obs)
    else:
        stamp = obs.agg(F.unix_millis(F.max("t"))).scalar()
        forecasts = forecaster(S.trim_series(obs)).select(
            stamp.alias("timestamp"), "deviceid", "values", F.lit(None).cast("boolean").alias("fitted"))
    forecasts = forecasts.persist()
    try:
        forecasts.write.mode("overwrite").parquet(f"{base}/forecasts/batch={batch_id}")
        write_topic(forecast_lines(forecasts), target, FORECAST_TOPIC, batch_id, writer)
    finally:
        forecasts.unpersist()


def refresh_forecasts(spark: SparkSession, source: Topic, root: str, target: str,
                      checkpoint: str, interval: str = "60 seconds", forecaster=None,
                      once: bool = False):
    """On every trigger that brings new rows, refit all devices and republish."""
    stream = read_stream(spark, source, "earliest")
    writer = writer_id(spark, checkpoint)
    w = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, bid: refresh_batch(df, bid, root, target, forecaster,
                                                   writer)))
    return run(with_trigger(w, interval, once), once)


def last_publication(spark: SparkSession, root: str) -> DataFrame:
    """The forecasts of the latest refit."""
    pubs = spark.read.schema(FORECAST_SCHEMA + ", batch bigint").parquet(f"{root.rstrip('/')}/forecasts")
    last = pubs.agg(F.max("batch")).scalar()
    return pubs.where(F.col("batch") == last).drop("batch")
