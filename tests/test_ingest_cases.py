"""Key filter, payload splitting, type filter and field rules on small inputs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tremor.operators import ingest as I
from tremor.operators.sensors import SENSORS, sensor

from .helpers import messages


def reading(s, without=None, **changed):
    """A made-up reading of sensor ``s``: its fields count up from 0.5, texts are "now"."""
    out = {"type": s.type_name}
    for i, f in enumerate(s.fields):
        *parents, name = f.path.removeprefix("$.").split(".")
        inner = out
        for parent in parents:
            inner = inner.setdefault(parent, {})
        if f.column != without:
            inner[name] = changed.get(f.column, i + 0.5 if f.kind == "number" else "now")
    return json.dumps(out)


G = reading(sensor("Gyro"))
G2 = reading(sensor("Gyro"), date="later")


def test_key_filter_keeps_only_plain_keys(spark):
    keys = ["a", "curl2", " curl", "CURL", "(None)", "", None, "(none)", "curl"]
    m = messages(spark, [(k, G) for k in keys])
    kept = [r.key for r in I.filter_valid_keys(m).orderBy("offset").collect()]
    assert kept == ["a", "curl2", " curl"]


def test_object_array_and_garbage_payloads(spark):
    multi = G.replace(",", ",\n  ")
    m = messages(spark, [("k", G), ("k", multi), ("key", f"[{G},{G2}]"), ("k", "[]"),
                         ("k", "not json"), ("k", None), ("k", '{"a":{"b":{"c":1}}}'),
                         ("k", G + " trailing"), ("k", "1")])
    r = I.explode_readings(m, "offset", "key").orderBy("offset", "pos").collect()
    assert [(x.offset, x.pos) for x in r] == [(0, 0), (1, 0), (2, 0), (2, 1), (6, 0)]
    assert {x.key for x in r if x.offset == 2} == {"key"}


def test_array_with_non_objects_keeps_other_readings(spark):
    m = messages(spark, [("dev", f"[1, null, {G}]")])
    readings = I.explode_readings(m)
    assert readings.count() == 3
    assert I.extract(readings, "Gyro").count() == 1


def test_numbers_must_be_json_numbers(spark):
    m = messages(spark, [("d", reading(sensor("Gyro"), x=v)) for v in (2, "7.5", True, "NaN", None)])
    rows = I.extract(I.explode_readings(m), "Gyro").collect()
    assert [r.x for r in rows] == [2.0]


def test_type_filter_is_case_sensitive(spark):
    acc = '{"type":"Accelerometer","x":1,"y":2,"z":3}'
    m = messages(spark, [("d", G), ("d", acc), ("d", '{"x":1}')])
    r = I.explode_readings(m)
    assert I.filter_sensor_type(r, "Accelerometer").count() == 1
    assert I.filter_sensor_type(r, "ACCELEROMETER").count() == 0


def test_every_field_is_required_and_typed(spark):
    for s in SENSORS:
        rows = [(s.type_name, reading(s), True)]
        rows += [(s.type_name, reading(s, without=f.column), False) for f in s.fields]
        rows += [(s.type_name, reading(s, **{f.column: "word"}), False)
                 for f in s.fields if f.kind == "number"]
        df = spark.createDataFrame(rows, "t string, v string, ok boolean")
        parsed = df.select("ok", F.parse_json("v").alias("r"))
        got = parsed.select("ok", I.passes_rules(s, "r").alias("pass")).collect()
        assert [r.ok for r in got] == [r["pass"] for r in got], s.type_name


def test_accelerometer_is_dated_by_its_message(spark):
    m = messages(spark, [("d", '{"type":"Accelerometer","x":1,"y":2,"z":3}')])
    row = I.extract(I.explode_readings(m), "Accelerometer").first()
    assert row.date is not None and (row.x, row.y, row.z) == (1.0, 2.0, 3.0)


def test_motion_flattens_nested_fields(spark):
    m = messages(spark, [("d", reading(sensor("DeviceMotion"), w=7, m11=8, pitch=9))])
    row = I.extract(I.explode_readings(m), sensor("DeviceMotion")).first()
    assert (row.x, row.w, row.m11, row.pitch, row.date) == (1.5, 7.0, 8.0, 9.0, "now")


def test_rejects_have_reasons(spark):
    m = messages(spark, [("curl", G), ("d", "garbage"), ("d", f'[{G}, 5, {{"type":"Foo"}}, {{"type":"Gyro"}}]'),
                         ("d", "[]")])
    r = {(x.offset, x.pos): x.reason for x in I.rejected_readings(m).collect()}
    assert r == {(0, None): "bad key", (1, None): "unreadable payload", (2, 1): "no type",
                 (2, 2): "unknown type", (2, 3): "bad fields"}


def test_record_dated_sensors_can_keep_the_payload_date(spark):
    m = messages(spark, [("d", '{"type":"Barometer","relativeAltitude":1,"pressure":2,"date":"t1"}'),
                         ("d", '{"type":"Barometer","relativeAltitude":1,"pressure":2}')])
    r = I.explode_readings(m)
    assert I.extract(r, "Barometer").count() == 2
    assert [x.date for x in I.extract(r, "Barometer", time="payload").collect()] == ["t1"]
