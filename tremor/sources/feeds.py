"""Text feeds: accelerometer readings and published forecasts.

Both are topics of ``ms ; device ; numbers...`` lines. A line that does not
parse becomes a row with ``valid = false`` and NULL fields, so bad input is
visible and counted instead of being turned into a fake reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.delimited import is_double_text, parse_double, parse_long, split_fields


def load_accelerometer_feed(messages: DataFrame) -> DataFrame:
    """Lines ``ms ; device ; x ; y ; z`` (extra fields ignored) → typed rows.

    Output: partition, offset, valid, ms, deviceid, x, y, z, timestamp (the
    record's own time, kept for arrival ordering).
    """
    f = messages.select("partition", "offset", "timestamp",
                        split_fields(F.col("value")).alias("_f"))
    ms, x, y, z = (parse_long(F.get("_f", 0)), parse_double(F.get("_f", 2)),
                   parse_double(F.get("_f", 3)), parse_double(F.get("_f", 4)))
    valid = F.coalesce((F.size("_f") >= 5) & ms.isNotNull() & x.isNotNull()
                       & y.isNotNull() & z.isNotNull(), F.lit(False))
    return f.select("partition", "offset", valid.alias("valid"),
                    F.when(valid, ms).alias("ms"),
                    F.when(valid, F.get("_f", 1)).alias("deviceid"),
                    F.when(valid, x).alias("x"), F.when(valid, y).alias("y"),
                    F.when(valid, z).alias("z"), "timestamp")


def load_forecast_feed(messages: DataFrame) -> DataFrame:
    """Lines ``ms ; device ; v1 ; ... ; vn`` (n may be 0) → forecast rows.

    Output: partition, offset, valid, timestamp (forecast epoch ms), deviceid,
    values, arrived (the record's own time).
    """
    f = messages.select("partition", "offset", F.col("timestamp").alias("arrived"),
                        split_fields(F.col("value")).alias("_f"))
    ms = parse_long(F.get("_f", 0))
    rest = F.slice("_f", 3, F.greatest(F.size("_f") - 2, F.lit(0)))
    numbers_ok = F.forall(rest, lambda v: is_double_text(v))
    valid = F.coalesce((F.size("_f") >= 2) & ms.isNotNull() & numbers_ok, F.lit(False))
    values = F.transform(rest, lambda v: parse_double(v))
    return f.select("partition", "offset", valid.alias("valid"),
                    F.when(valid, ms).alias("timestamp"),
                    F.when(valid, F.get("_f", 1)).alias("deviceid"),
                    F.when(valid, values).alias("values"), "arrived")
