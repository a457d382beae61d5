"""HTTP ingest requests as keyed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import join_key_parts

RAW_TOPIC = "sensor-reading"


def derive_message_keys(requests: DataFrame) -> DataFrame:
    """(request_id, key): non-empty parts of path key, device id and device type
    joined with '_', nothing trimmed; all empty gives ''."""
    key = join_key_parts(F.col("path_key"), F.col("device_id"), F.col("device_type"))
    return requests.select("request_id", key.alias("key"))


def ingest_http_requests(requests: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """(request_id, key, value, topic): each request as a raw topic message,
    the body passed on unvalidated."""
    key = join_key_parts(F.col("path_key"), F.col("device_id"), F.col("device_type"))
    return requests.select("request_id", key.alias("key"), F.col("body").alias("value"),
                           F.lit(topic).alias("topic"))
