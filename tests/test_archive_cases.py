"""Backup, legacy and keyed-line archives; archiving then restoring round trip."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F

from tremor.operators.ingest import explode_readings_as_text
from tremor.plans.archive import keyed_lines_from_backups, replay_counts
from tremor.sinks import archive as sink
from tremor.sinks.archive import (compact_archive, compacted_archive, repaired_files,
                                  write_archive_batch)
from tremor.sources import archives as A
from tremor.streaming.ingest import archive_batch

from .helpers import messages


def files(spark, items):
    return spark.createDataFrame(items, "path string, content string")


def test_restore_backup(spark):
    f = files(spark, [("archive/x/part-00000.json", '[{"a" : [{"x":1.10}]},{"b" : {"x":2}}]'),
                      ("archive/y/part-00000.json", '[{"a" : {"x":1}}, 3]'),
                      ("archive/x/_SUCCESS", "")])
    rows = A.restore_archive(f).collect()
    good = sorted((r.idx, r.key, json.loads(r.value)) for r in rows if r.parsed)
    assert good == [(0, "a", [{"x": 1.1}]), (1, "b", {"x": 2})]
    assert [(r.path, r.idx) for r in rows if not r.parsed] == [("archive/y/part-00000.json", None)]


def test_restore_backup_above_the_variant_limit(spark, scratch_dir):
    # Made-up backup of 140 MB: 140 messages of one million characters.
    folder = Path(scratch_dir, "archive")
    folder.mkdir()
    entry = '{"k" : {"s":"' + "x" * 1_000_000 + '"}}'
    (folder / "part-00000.json").write_text("[" + ",\n".join([entry] * 140) + "]")
    got = A.restore_archive(A.read_archive_files(spark, scratch_dir)).groupBy("parsed", "key").agg(
        F.count("*").alias("n"), F.sum(F.length("value")).alias("chars")).collect()
    assert [tuple(r) for r in got] == [(True, "k", 140, 140 * 1_000_008)]


def test_only_whole_arrays_of_objects_parse(spark):
    # Deliberately broken backups, made up for the test.
    broken = ['[{"a":1}', '[{"a":1}] x', '[{"a":1},]', '[,{"a":1}]', '[{"a":1} {"b":2}]', '{"a":1}', "",
              '[{"a":NaN}]', '["{}"]', "[null]", "[{'a':1}]", None]
    f = files(spark, [(f"archive/{i}.json", text) for i, text in enumerate(broken)]
              + [("archive/empty.json", " [ ] "), ("archive/good.json", ' [ {"a":[1,"],["]} , {} ]\n')])
    rows = A.restore_archive(f).collect()
    assert sorted(r.path for r in rows if not r.parsed) == sorted(f"archive/{i}.json" for i in range(len(broken)))
    assert [(r.path, r.idx, r.key, r.value) for r in rows if r.parsed] == [
        ("archive/good.json", 0, "a", '[1,"],["]')]


def test_repeated_names_lose_no_message(spark):
    f = files(spark, [("archive/a.json", '[{"k":{"x":1,"x": 2}},{"k2":{"s":"a \\" b"}, "k2" : [ ]}]')])
    rows = sorted((r.idx, r.key, r.value) for r in A.restore_archive(f).collect())
    assert rows == [(0, "k", '{"x":1,"x":2}'), (1, "k2", '[]'), (1, "k2", '{"s":"a \\" b"}')]
    m = messages(spark, [("a", '[{"type":"Gyro","x":1,"x":2,"y":0,"z":0,"date":"d"},{"type":"Light"}]')])
    assert [(r.pos, json.loads(r.reading)["type"]) for r in explode_readings_as_text(m).collect()] == [
        (0, "Gyro"), (1, "Light")]


def test_repaired_files_always_parse(spark):
    f = files(spark, [("legacy/t/part-00001", 'a: [{"x": 1}]b: [{"x": tru]')])
    done = repaired_files(A.repair_legacy_archive(f)).first()
    assert done.path == "legacy/t/part-00001.json"
    assert json.loads(done.text) == [{"a": [{"x": 1}]}, {"b": '[{"x":tru]'}]


def test_repair_legacy_blocks(spark):
    f = files(spark, [("legacy/t/part-00001", 'dev A: [ {"x": 1} ]devB: [{"x": 2},\n{"x": 3}]')])
    rows = [(r.idx, r.key, r.value, r.valid) for r in A.repair_legacy_archive(f).orderBy("idx").collect()]
    assert rows == [(0, "dev A", '[{"x":1}]', True), (1, "devB", '[{"x":2},{"x":3}]', True)]


def test_keyed_lines_split_once(spark):
    f = files(spark, [("preformatted/1.data", "a;{\"x\":1}\n\nno separator\nb;c;d\r\n")])
    rows = [(r.line_no, r.key, r.value) for r in A.read_keyed_lines(f).orderBy("line_no").collect()]
    assert rows == [(1, "a", '{"x":1}'), (4, "b", "c;d")]


def test_archive_then_restore_round_trip(spark, scratch_dir):
    # Made-up payloads, including text that is not JSON and a key needing escapes.
    m = messages(spark, [("a", '{"x": 1.10, "s": "two  words"}'), (None, "[1, 2]"),
                         ('q"uote', "not json"), ("b", None)])
    folder = write_archive_batch(m, f"{scratch_dir}/archive/sensor-reading", 7)
    back = A.read_archive_files(spark, scratch_dir)
    assert [r.path for r in back.collect()][0].startswith("archive/sensor-reading/")
    restored = sorted((r.key, json.loads(r.value)) for r in A.restore_archive(back).collect())
    assert folder.endswith("+0200-7")
    assert restored == sorted([("a", {"x": 1.1, "s": "two  words"}), ("(none)", [1, 2]),
                               ('q"uote', "not json"), ("b", None)])


def test_backup_and_index_parse_payloads_once(spark, scratch_dir, monkeypatch):
    # Made-up payloads; the second is not JSON, the third record has neither key nor value.
    m = messages(spark, [("a", '{"x": 1}'), ("b", "not json"), (None, None)])
    seen, parse = Path(scratch_dir, "seen"), sink.parse_document

    @F.udf("string")
    def noted(text):
        with seen.open("a") as out:
            out.write(".")
        return text

    monkeypatch.setattr(sink, "parse_document", lambda text: parse(noted(text)))
    archive_batch(m.withColumn("_started", F.current_timestamp()), 3, f"{scratch_dir}/archive", f"{scratch_dir}/index")
    assert seen.read_text() == "..."
    index = spark.read.parquet(f"{scratch_dir}/index")
    assert sorted((r.key, r.payload, r.batch) for r in index.collect()) == [
        ("(none)", "null", 3), ("a", '{"x":1}', 3), ("b", '"not json"', 3)]
    assert [r.value for r in A.restore_archive(A.read_archive_files(spark, scratch_dir)).collect()].count('{"x":1}') == 1


def test_export_and_replay(spark):
    f = files(spark, [("archive/x/part-00000.json",
                       '[{"d1" : {"type":"Gyro","x":1,"y":2,"z":3,"date":"t"}},{"curl" : {"type":"Light","brightnes":1,"date":"t"}}]'),
                      ("preformatted/2.data", 'd2;[{"type":"Light","brightnes":0.5,"date":"t"}, {"type":"Gyro"}]')])
    lines = sorted(r.line for r in keyed_lines_from_backups(f).collect())
    assert lines[0].startswith("curl;") and lines[1].startswith("d1;")
    counts = {r.sensortype: (r.readings, r.devices) for r in replay_counts(
        A.archived_messages(f).unionByName(A.read_keyed_lines(f).select("key", "value"))).collect()}
    assert counts["Gyro"] == (1, 1) and counts["Light"] == (1, 1) and counts["Battery"] == (0, 0)
    assert len(counts) == 8


def test_hourly_files_replace_each_other(spark, scratch_dir):
    at = lambda minute: dt.datetime(2026, 3, 14, 8 + minute // 60, minute % 60, tzinfo=dt.timezone.utc)
    rows = [("archive/b.json", at(1), '[{"k": 1}, {"k": 1}]'), ("archive/a.json", at(1), '[{"a" : "x  y"}]'),
            ("archive/c.json", at(0), "[{]"), ("archive/d.json", at(2), "[]"), ("archive/e.json", at(61), "[{}]")]
    f = spark.createDataFrame(rows, "path string, modified timestamp, content string")
    for _ in range(2):
        compact_archive(f, scratch_dir)
        got = compacted_archive(spark, scratch_dir).orderBy("hour", "idx").collect()
        assert [(r.hour.hour, r.idx, r.path[8], r.entry, r.readable) for r in got] == [
            (8, None, "c", None, False), (8, 0, "a", '{"a":"x  y"}', True), (8, 1, "b", '{"k":1}', True),
            (8, 2, "b", '{"k":1}', True), (9, 0, "e", "{}", True)]
    found = sorted(str(p.relative_to(scratch_dir)) for p in Path(scratch_dir, "files").rglob("*.*")
                   if p.is_file() and not p.name.startswith("."))
    assert found == ["files/archive/sensor-reading/2026-03-14T08/part-00000.json",
                     "files/archive/sensor-reading/2026-03-14T09/part-00000.json",
                     "files/quarantine/archive/c.json"]
    assert Path(scratch_dir, "files/quarantine/archive/c.json").read_text() == "[{]"
    whole = A.read_archive_files(spark, f"{scratch_dir}/files")
    pairs = lambda files: sorted((r.key, r.value) for r in A.archived_messages(files).collect())
    assert pairs(whole) == pairs(f)
