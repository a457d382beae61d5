"""Comparing forecasters on the last seconds of each device, held back from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import arima as A

#: Seconds before the end of the training data that the trend line is fitted to.
TREND_SECONDS = 120
#: A series counts as a straight line from this ratio on; forecasts of such a series would
#: otherwise rest on rounding errors.
SINGULAR_RATIO = 1e-12
#: Smaller errors are rounding and count as none.
ROUNDING = 1e-9


def forecasts(train: DataFrame, horizon: int = A.HORIZON) -> DataFrame:
    """(deviceid, end, forecaster, values): what each forecaster expects after the last
    training second ``end`` (epoch seconds); ``values`` is NULL where it has no forecast."""
    second = F.unix_seconds("t")
    ends = train.groupBy("deviceid").agg(F.max(second).alias("end"), F.max_by("value", "t").alias("_last"))
    after = (second - F.col("end")).cast("double")
    line = (train.join(ends, "deviceid").where(after > -TREND_SECONDS).groupBy("deviceid")
            .agg(F.regr_slope("value", after).alias("_slope"), F.regr_intercept("value", after).alias("_at_end")))
    fit = A.fit_arima(train, singular_ratio=SINGULAR_RATIO).select("deviceid", "c", "phi", "last_value", "last_diff",
                                                                   "fitted")
    steps = F.sequence(F.lit(1), F.lit(horizon))
    values = {
        "arima": F.when(F.col("fitted"), A.forecast_values("c", "phi", "last_value", "last_diff", horizon)),
        "last": F.array_repeat("_last", horizon),
        "trend": F.when(F.col("_slope").isNotNull(),
                        F.transform(steps, lambda i: F.col("_at_end") + i * F.col("_slope"))),
    }
    return ends.join(line, "deviceid").join(fit, "deviceid").select("deviceid", "end", F.explode(F.array(*[
        F.struct(F.lit(name).alias("forecaster"), v.alias("values")) for name, v in values.items()
    ])).alias("_f")).select("deviceid", "end", "_f.*")


def compare_forecasters(obs: DataFrame, horizon: int = A.HORIZON) -> DataFrame:
    """(deviceid, forecaster, n, mae, bias) over the ``horizon`` seconds after the training data.

    ``obs`` is (deviceid, t, value), one row per observed second; seconds without a number
    count as not observed. Training data end ``horizon`` seconds before a device's last
    second; a device that has none gives no row. ``n`` is the number of observed seconds
    compared; the errors are NULL if there are none or the forecaster has no forecast.
    """
    second = F.unix_seconds("t")
    obs = obs.where(F.col("value").isNotNull() & ~F.isnan("value"))
    cuts = obs.groupBy("deviceid").agg((F.max(second) - horizon).alias("_cut"))
    split = obs.join(cuts, "deviceid")
    expected = forecasts(split.where(second <= F.col("_cut")).drop("_cut"), horizon)
    held = split.where(second > F.col("_cut")).select("deviceid", second.alias("_s"), "value")
    step = F.col("_s") - F.col("end")
    met = expected.join(held.withColumnRenamed("deviceid", "_device"),
                        (F.col("deviceid") == F.col("_device")) & step.between(1, horizon), "left")
    error = F.get("values", (step - 1).cast("int")) - F.col("value")
    error = F.when(F.abs(error) < ROUNDING, 0.0).otherwise(error)
    return met.groupBy("deviceid", "forecaster").agg(
        F.count("value").cast("int").alias("n"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"))
