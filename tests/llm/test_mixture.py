"""Word targets per source and the weighted draw that fills them."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import functions as F

from tests.llm.helpers import documents, saved, words
from tremor.llm.mixture import document_mix, mix


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, full = share * sum(sizes.values()), {}
    while True:
        open_ = {s: w for s, w in weight.items() if s not in full}
        share_of = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        above = [s for s in open_ if share_of[s] > most * sizes[s]]
        if not above:
            return full | share_of
        for s in above:
            full[s] = most * sizes[s]
            left -= full[s]


def test_targets_and_taken_words(spark, scratch_dir):
    rows = [(i, "word " * (1 + i * 7 % 30), f"s{i * i % 7}" if i % 11 else None)
            for i in range(900)]
    rows += [(1000 + i, "big text here " * 9, "hot") for i in range(600)]
    rows += [(5000, None, "s1"), (5001, "", "empty"), (None, "a b c", "s1"), (3, "word", "s2")]
    folder = saved(documents(spark, rows), scratch_dir)
    got = document_mix(spark, folder).collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for r in rows:
        sizes[r[2]] = sizes.get(r[2], 0) + len(words(r[1]))
    want = plain_targets(sizes)
    assert sorted({round(r.target, 6) for r in got}) == sorted({round(v, 6) for v in want.values()})
    taken: dict = {}
    for r in got:
        assert r.taken <= 2 * r.size
        taken[(r.source_size, round(r.target, 6))] = (
            taken.get((r.source_size, round(r.target, 6)), 0) + r.taken)
    for (_, target), n in taken.items():
        assert abs(n - target) <= 30
    again = document_mix(spark, folder).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_better_documents_are_drawn_more_often(spark):
    docs = documents(spark, [(i, f"t{i} " * 10, "a") for i in range(4000)])
    weight = F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    got = mix(docs, share=0.25, quality=weight).filter("copies > 0")
    even = got.filter("doc_id % 2 = 0").count() / got.count()
    # With a quarter drawn, p(even) = 1 - q^4 and p(odd) = 1 - q where 2 - q - q^4 = 0.5.
    q = next(x / 1e4 for x in range(10000) if x / 1e4 + (x / 1e4) ** 4 >= 1.5)
    assert math.isclose(even, (1 - q ** 4) / 0.5, abs_tol=0.05)


def test_quality_is_computed_once_per_document(spark, scratch_dir):
    seen = Path(scratch_dir, "seen")

    @F.udf("double")
    def noted(text):
        with seen.open("a") as out:
            out.write(".")
        return 1.0

    docs = documents(spark, [(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (None, "c", "x")])
    got = mix(docs, quality=noted("text")).collect()
    assert sorted((r.size, r.source_size) for r in got) == [(0, 0), (1, 5), (2, 5), (2, 5)]
    assert len(seen.read_text()) == len(got)


def test_clashing_columns_and_empty_tables(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", None)])
    got = mix(docs.withColumns({"target": F.lit("old"), "copies": F.lit(9)}))
    assert got.columns == [*docs.columns, "size", "source_size", "target", "copies"]
    assert got.count() == 2
    assert mix(docs.limit(0)).count() == 0
