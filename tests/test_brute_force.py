"""Queries checked against plain-Python versions on the sample tables."""

from __future__ import annotations

import json
import math
import random
import re
from tremor.plans import archive, history

from .conftest import data_dir, duck


def exact_quantile(values, q):
    s = sorted(values)
    need = q * len(s)
    for i, v in enumerate(s, 1):
        if i >= need - 1e-12:
            return v
    return s[-1]


LEGACY = re.compile(r"([^:]*):\s*(\[.*?\])(?!,)")


def test_legacy_repair_matches_python_regex(spark):
    for folder in ("sf0.01", "sf0.1", "odd"):
        con = duck(data_dir(folder))
        files = con.execute("SELECT path, content FROM archive_files").fetchall()
        want = []
        for path, content in files:
            name = path.rsplit("/", 1)[-1]
            if not name.startswith("part-") or path.endswith(".json"):
                continue
            text = content.replace("\r", "").replace("\n", "")
            for i, m in enumerate(LEGACY.finditer(text)):
                want.append((path, i, m.group(1).strip(), re.sub(r"\s", "", m.group(2))))
        got = [(r.path, r.idx, r.key, r.value) for r in archive.repair_legacy_archive(spark, data_dir(folder)).collect()]
        assert sorted(got) == sorted(want), folder


def _floats(line: str):
    return [float(x) for x in line.split(" ; ")]


def test_second_mean_dump(spark):
    d = data_dir("sf0.01")
    got = history.export_second_means(spark, d).collect()
    header = [r for r in got if r.key == ""]
    assert len(header) == 1 and header[0].deviceid is None
    assert header[0].value == "timestamp ; year ; month ; day ; hour ; minute ; second ; deviceid ; z_average"
    con = duck(d)
    means = {(r[0], r[1]): r[2] for r in con.execute(history.DOWNSAMPLE_MEAN_SQL).fetchall()}
    body = [r for r in got if r.key != ""]
    assert len(body) == len(means)
    for r in body:
        f = r.value.split(" ; ")
        t = r.second
        assert [int(x) for x in f[1:7]] == [t.year, t.month, t.day, t.hour, t.minute, t.second]
        assert f[7] == r.deviceid == r.key
        assert math.isclose(float(f[8]), r.z_average, rel_tol=1e-12)
        assert int(f[0]) % 1000 == 0


def _refuse(name):
    raise ValueError(name)


def _document(content):
    try:
        value = json.loads(content, parse_constant=_refuse)
    except ValueError:
        return []
    values = value if isinstance(value, list) else [value]
    return [(i, v) for i, v in enumerate(values) if isinstance(v, dict)]


def test_inferred_members(spark):
    names = {int: "bigint", float: "double", bool: "boolean", str: "string", dict: "object", list: "array"}
    for folder in ("sf0.01", "odd"):
        path = data_dir(folder)
        docs = spark.read.parquet(f"{path}/capture_documents.parquet").collect()
        readings = [(d.path, i, r) for d in docs for i, r in _document(d.content or "")]
        kinds = {}
        for _, _, r in readings:
            for field, value in r.items():
                if value is not None:
                    kinds.setdefault(field, set()).add(names[type(value)])
        one = lambda k: next(iter(k)) if len(k) == 1 else "double" if k == {"bigint", "double"} else "string"
        want = [(p, i, field, one(kinds[field]), json.dumps(value, sort_keys=True))
                for p, i, r in readings if r.get("type") == "Gyro" for field, value in r.items()
                if value is not None]
        got = [(r.path, r.pos, r.field, r.field_type, json.dumps(json.loads(r.value), sort_keys=True))
               for r in archive.read_json_inferred_rows(spark, path).collect()]
        assert want and len(got) == len(want)
        plain = lambda rows: sorted((*r[:4], str(float(r[4])) if re.fullmatch(r"[-0-9.e+]+", r[4]) else r[4])
                                    for r in rows)
        assert plain(got) == plain(want)
