"""Erasing a phone: nothing written names it, and nothing of other phones is lost."""

from __future__ import annotations

import re
from collections import Counter

from tremor.plans.archive import PHONE_TABLES, TEST_PHONE, erase_device
from tremor.sinks.erasure import erase_phone, lines_without
from tremor.sources import archives as A
from tremor.sources.tables import read_table

from .conftest import data_dir


def stored_messages(files):
    """Every (path, key, value) that the archive readers find."""
    found = A.restore_archive(files).where("parsed").select("path", "key", "value")
    for reader in (A.read_keyed_lines, A.repair_legacy_archive):
        found = found.union(reader(files).select("path", "key", "value"))
    return Counter(tuple(r) for r in found.collect())


def test_all_tables_keep_other_phones_only(spark, scratch_dir):
    before, after = data_dir("sf0.01"), f"{scratch_dir}/erased"
    assert all(r.rows_hit for r in erase_device(spark, before, root=after).collect())
    for name in PHONE_TABLES:
        old, new = (Counter(tuple(r) for r in read_table(spark, d, name).collect()) for d in (before, after))
        assert not any(TEST_PHONE in re.sub(r"[\r\n]", "", str(v)) for row in new for v in row)
        if name != "archive_files":
            assert new == Counter({r: n for r, n in old.items() if not any(TEST_PHONE in str(v) for v in r)})
    old, new = (stored_messages(read_table(spark, d, "archive_files")) for d in (before, after))
    assert new == Counter({m: n for m, n in old.items() if TEST_PHONE not in m[1] + m[2]})
    again = erase_device(spark, after, root=f"{scratch_dir}/again").collect()
    assert not any(r.rows_hit for r in again)


def test_files_of_every_kind(spark, scratch_dir):
    # Made-up files; the phone's id is "ID-1".
    rows = [("archive/a.json", '[{"ID-1_x" : 1,"b\\"" : {"x":1.10}},\n{"c" : ["ID-1"]},{"c" : [2]}]'),
            ("archive/broken.json", 'one\ntwo ID-1\nthree ID\n-1 four\nfive'),
            ("x.data", 'k;{"a":1}\nID-1;{}\nno message\nl;2'),
            ("legacy/part-0", "a: [1,\n2]ID\n-1: [3] ,b: [[4], 5]c: [\"ID-1\"]"),
            ("capture/ID-1.json", '{"x":"ID-1"}'), ("capture/2.json", '{"x":1}'), (None, None)]
    files = spark.createDataFrame(rows, "path string, content string")
    assert erase_phone(files, "ID-1", f"{scratch_dir}/files", of_files=True) == (7, 5)
    got = {r.path: r.content for r in spark.read.parquet(f"{scratch_dir}/files").collect()}
    assert got == {"archive/a.json": '[{"b\\"" : {"x":1.10}},\n{"c" : [2]}]', "archive/broken.json": "one\nfive",
                   "x.data": 'k;{"a":1}\nl;2', "legacy/part-0": "a: [1,2] \n,b: [[4],5]",
                   "capture/erased.json": "", "capture/2.json": '{"x":1}', None: None}
    assert erase_phone(files.limit(0), "ID-1", f"{scratch_dir}/none", of_files=True) == (0, 0)


def test_lines_that_meet_after_a_removal():
    assert lines_without(["keep", "ab", "abcd", "", "cd", "keep"], "abcd") == ["keep", "keep"]
