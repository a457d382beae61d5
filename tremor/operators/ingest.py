"""Ingest operators: key filter, payload splitting, type filter, typed extraction,
rejects and quality counts. Input is a messages DataFrame
``(key, value, topic, partition, offset, timestamp)``; ``(partition, offset)``
names a record and ``pos`` the reading's index inside its payload, so
``(partition, offset, pos)`` is a reading's arrival.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import is_valid_key
from ..functions.payload import (PAYLOAD_DATE_FORMAT, compact_json, number_sql, parse_document,
                                 payload_items, string_sql, text_sql, with_repeated_keys)
from .sensors import SENSORS, Sensor, sensor as sensor_by_type

RECORD = ["partition", "offset"]
ARRIVAL = ["partition", "offset", "pos"]
OTHER_LABEL = "other"


def once_per_record(messages: DataFrame) -> DataFrame:
    """Redelivered copies of a record are identical; keep one per (partition, offset)."""
    return messages.dropDuplicates(RECORD)


def filter_valid_keys(messages: DataFrame) -> DataFrame:
    """Drop records whose key is NULL, empty, '(none)' or 'curl' (any case)."""
    return messages.where(is_valid_key(F.col("key")))


def explode_readings(messages: DataFrame, *carry: str) -> DataFrame:
    """One row per reading: ``carry`` columns, ``pos`` and ``reading`` (VARIANT).

    An object payload is one reading (pos 0), an array one per element;
    scalars, NULL and text that is not one JSON document give none.
    """
    carry = carry or ("partition", "offset", "key", "timestamp")
    docs = with_repeated_keys(messages).select(*carry, parse_document(F.col("value")).alias("_doc"))
    return docs.select(*carry, F.posexplode(payload_items(F.col("_doc"))).alias("pos", "reading"))


def type_sql(reading: str = "reading") -> str:
    """SQL: the reading's ``type`` member when it is a JSON string, else NULL."""
    return string_sql(reading, "$.type")


def reading_type(reading: str = "reading") -> Column:
    return F.expr(type_sql(reading))


def with_type(readings: DataFrame) -> DataFrame:
    return readings.withColumn("type", reading_type())


def filter_sensor_type(readings: DataFrame, type_name: str) -> DataFrame:
    """Readings whose type equals ``type_name`` exactly (case matters)."""
    if "type" in readings.columns:
        return readings.where(F.col("type") == F.lit(type_name))
    return readings.where(reading_type() == F.lit(type_name))


def field_sql(f, reading: str = "reading") -> str:
    return (number_sql if f.kind == "number" else text_sql)(reading, f.path)


def field_columns(sensor: Sensor, reading: str = "reading") -> list[Column]:
    return [F.expr(field_sql(f, reading)).alias(f.column) for f in sensor.fields]


def rules_sql(sensor: Sensor, reading: str = "reading") -> str:
    """SQL: every required field of the sensor is present and well typed."""
    return " AND ".join(f"({field_sql(f, reading)}) IS NOT NULL" for f in sensor.fields)


def passes_rules(sensor: Sensor, reading: str = "reading") -> Column:
    return F.expr(rules_sql(sensor, reading))


def own_rules_sql(type_expr: str, reading: str = "reading") -> str:
    """SQL: field rules of the reading's own type; NULL for unknown types."""
    branches = " ".join(f"WHEN {type_expr} = '{s.type_name}' THEN ({rules_sql(s, reading)})"
                        for s in SENSORS)
    return f"CASE {branches} END"


def passes_own_rules(type_expr: str | None = None, reading: str = "reading") -> Column:
    return F.expr(own_rules_sql(type_expr or type_sql(reading), reading))


def extract(readings: DataFrame, sensor: Sensor | str, time: str = "record") -> DataFrame:
    """Typed rows of one sensor: deviceid, date, fields..., partition, offset, pos.

    A reading with a missing or wrongly typed field is dropped whole; the
    other readings of its message are unaffected. Record-dated sensors
    (accelerometer, barometer) take the message timestamp as date, which is
    replayable; ``time="payload"`` keeps their payload date text instead and
    then requires it.
    """
    s = sensor_by_type(sensor) if isinstance(sensor, str) else sensor
    if time not in ("record", "payload"):
        raise ValueError(f"time must be 'record' or 'payload', not {time!r}")
    typed = filter_sensor_type(readings, s.type_name)
    cols = [F.col("key").alias("deviceid")]
    if s.dated_by_record:
        cols.append(F.col("timestamp").alias("date") if time == "record"
                    else F.expr(text_sql("reading", "$.date")).alias("date"))
    cols += field_columns(s)
    out = typed.select(*cols, *ARRIVAL)
    return out.where(reduce(lambda a, b: a & b,
                            [F.col(c).isNotNull() for c in s.columns]))


def sensor_readings(messages: DataFrame, sensor: Sensor | str,
                    dedupe: bool = True) -> DataFrame:
    """Valid-key messages → typed rows of one sensor, once per arrival."""
    rows = extract(explode_readings(filter_valid_keys(messages)), sensor)
    return rows.dropDuplicates(ARRIVAL) if dedupe else rows


def explode_readings_as_text(messages: DataFrame) -> DataFrame:
    """Readings once per arrival with the reading as compact JSON text."""
    r = explode_readings(once_per_record(messages), "partition", "offset", "key")
    return r.select(*ARRIVAL, "key", compact_json(F.col("reading")).alias("reading"))


def rejected_readings(messages: DataFrame) -> DataFrame:
    """Everything the ingest drops, with a reason, in a single pass over the payloads.

    'bad key' (record level, not parsed), 'unreadable payload' (record level:
    NULL, not JSON, or a JSON scalar), then per reading 'no type', 'unknown
    type' or 'bad fields'.
    """
    valid = is_valid_key(F.col("key"))
    docs = with_repeated_keys(messages).select(*RECORD, "key", valid.alias("_valid"),
                           F.when(valid, parse_document(F.col("value"))).alias("_doc"))
    staged = docs.select(*RECORD, "key", "_valid",
                         F.when(F.col("_valid"), payload_items(F.col("_doc"))).alias("_items"))
    staged = staged.select(*RECORD, "key", "_valid",
                           F.col("_items").isNull().alias("_unreadable"),
                           F.posexplode_outer("_items").alias("pos", "reading"))
    t = type_sql()
    names = ", ".join(f"'{s.type_name}'" for s in SENSORS)
    reason = F.expr(
        "CASE WHEN NOT _valid THEN 'bad key' WHEN _unreadable THEN 'unreadable payload' "
        f"WHEN pos IS NULL THEN NULL WHEN ({t}) IS NULL THEN 'no type' "
        f"WHEN ({t}) NOT IN ({names}) THEN 'unknown type' "
        f"WHEN NOT ({own_rules_sql(t)}) THEN 'bad fields' END")
    out = staged.select(*RECORD, F.when(F.col("_valid") & ~F.col("_unreadable"),
                                        F.col("pos")).alias("pos"),
                        "key", reason.alias("reason"))
    return out.where(F.col("reason").isNotNull()).dropDuplicates(ARRIVAL)


def type_label(type_col: Column) -> Column:
    names = [s.type_name for s in SENSORS]
    return F.when(type_col.isin(*names), type_col).otherwise(F.lit(OTHER_LABEL))


def ingest_quality_report(messages: DataFrame) -> DataFrame:
    """Per sensor type label: readings, valid, invalid and distinct devices."""
    r = explode_readings(filter_valid_keys(messages), "partition", "offset", "key")
    t = type_sql()
    labelled = r.select(*ARRIVAL, "key", type_label(F.expr(t)).alias("type_label"),
                        F.expr(f"coalesce({own_rules_sql(t)}, false)").alias("ok"))
    labelled = labelled.dropDuplicates(ARRIVAL)
    return (labelled.groupBy("type_label")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.sum(F.col("ok").cast("long")).alias("valid"),
                 F.count_distinct("key").alias("devices"))
            .select("type_label", "readings", "valid",
                    (F.col("readings") - F.col("valid")).alias("invalid"), "devices"))


# A message whose newest reading is older than this was uploaded offline.
OFFLINE_AFTER_MS = 3_600_000


def upload_delays(messages: DataFrame, offline_after_ms: int = OFFLINE_AFTER_MS) -> DataFrame:
    """Per device: how long readings wait between being taken and being sent.

    A message's delay is its record time minus the newest payload date among
    its readings (readings without a readable date are skipped). Output:
    deviceid, messages (with a dated reading), mean_delay_s, max_delay_s and
    offline_uploads (messages delayed more than ``offline_after_ms``).
    Aggregated per message first, then per device, both partial aggregates.
    """
    r = explode_readings(filter_valid_keys(messages))
    taken = F.try_to_timestamp(F.expr(text_sql("reading", "$.date")), F.lit(PAYLOAD_DATE_FORMAT))
    per_msg = (r.select(*RECORD, "key", "timestamp", taken.alias("_taken"))
               .where(F.col("_taken").isNotNull())
               .groupBy(*RECORD, "key", "timestamp").agg(F.max("_taken").alias("_newest")))
    delay = (F.unix_millis("timestamp") - F.unix_millis("_newest")).alias("_delay")
    return (per_msg.select("key", delay).groupBy(F.col("key").alias("deviceid"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 (F.avg("_delay") / 1000).alias("mean_delay_s"),
                 (F.max("_delay") / 1000).alias("max_delay_s"),
                 F.sum(F.when(F.col("_delay") > offline_after_ms, 1).otherwise(0)).cast("long")
                 .alias("offline_uploads")))
