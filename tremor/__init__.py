"""tremor: phone sensor analytics on Spark DataFrames and Structured Streaming.

Raw keyed JSON messages are validated and routed into per-sensor history and
current-value tables; accelerometer series are resampled, interpolated and
forecast with ARIMA(1,1,0) (batch layer) and short linear trends (speed layer);
both layers are blended into combined views; message archives are written,
repaired, restored and replayed; ingest throughput is measured.

Every job is a function from DataFrames to DataFrames so that Catalyst plans
it end to end; streaming jobs reuse the same functions inside micro-batches.
"""

__version__ = "0.1.0"
