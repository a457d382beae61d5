"""Structured Streaming jobs. Each reads a topic (Kafka or a folder of Parquet
files with the messages schema), runs the batch operators inside
``foreachBatch`` and writes idempotently per batch id, so a restart from the
checkpoint neither loses nor duplicates rows."""
