"""Fingerprints against a plain bit count; the edited text; the near search."""

from __future__ import annotations

import hashlib
import random

import xxhash
from pyspark.sql import functions as F

from tests.llm.helpers import documents, saved, words
from tremor.llm.simhash import (agreeing_blocks, document_fingerprints, fingerprints, near_counts,
                                near_fingerprints)


def some_text(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("alpha beta gamma delta épsilon zeta eta theta".split())
                    + str(rng.randrange(50)) for _ in range(n))


def plain_fingerprint(text):
    """Every word votes for or against each bit."""
    tally = [0] * 64
    for word in words(text):
        code, weight = xxhash.xxh64_intdigest(word.encode(), seed=42), max(len(word) - 3, 0) * 8 + 1
        for bit in range(64):
            tally[bit] += weight if code >> bit & 1 else -weight
    return sum(1 << bit for bit in range(64) if tally[bit] > 0)


def test_fingerprints_are_the_majority_vote(spark):
    texts = [some_text(i, i) for i in range(40)] + [None, "", " \t ", "a a b", "x" * 5000 + " short words"]
    got = fingerprints(documents(spark, list(enumerate(texts))), ["doc_id"]).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == {
        i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_many_equal_long_rows(spark, scratch_dir):
    rows = spark.range(600).select(
        F.lit(5).cast("long").alias("doc_id"), F.repeat(F.lit("longwords" * 20 + " "), 2700).alias("text"))
    table = saved(rows.union(documents(spark, [(1, "one")]).select("doc_id", "text")), scratch_dir)
    got = document_fingerprints(spark, table).groupBy("doc_id", "fingerprint").count().collect()
    assert {r.doc_id: r["count"] for r in got} == {5: 600, 1: 1}
    assert int(next(r.fingerprint for r in got if r.doc_id == 5), 16) == plain_fingerprint("longwords" * 20)


def test_empty_table(spark, scratch_dir):
    assert document_fingerprints(spark, saved(documents(spark, []), scratch_dir)).collect() == []


def test_edited_texts_and_likeness(spark, scratch_dir):
    rows = [(i * 7, some_text(i, 5 + i * 3)) for i in range(60)]
    rows += [(1000, None), (1001, ""), (1002, "one two"), (None, "no id at all")]
    got = document_fingerprints(spark, saved(documents(spark, rows + [rows[3]]), scratch_dir)).collect()
    assert len(got) == len(rows) + 1
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    by_id = {r.doc_id: r for r in got}
    for (i, text), (j, following) in zip(order, order[1:] + order[:1]):
        text, following, row = text or "", following or "", by_id[i]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        bits = int(row.fingerprint, 16) ^ int(by_id[j].fingerprint, 16)
        assert row.near_next == 1 - bin(bits).count("1") / 64
        if edited == text:
            assert row.fingerprint == row.edited_fingerprint
    long = [r for r in got if r.n_chars > 300]
    assert sum(r.near_edited for r in long) > sum(r.near_next for r in long) + 0.08 * len(long)


def test_near_search_finds_every_pair(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(150)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))) for v in values]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    want = {(min(a, b), max(a, b)) for a in signed for b in signed
            if a != b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 3}
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for agreeing in (2, 3, 4):
        assert {tuple(r) for r in near_fingerprints(table, 3, agreeing).collect()} == want
    assert [agreeing_blocks(10 ** e) for e in (0, 7, 8, 10, 11, 15)] == [2, 2, 3, 4, 5, 5]


def test_counts_in_large_buckets(spark):
    # 700 fingerprints that differ in their low bits only share buckets; some rows repeat.
    rng = random.Random(8)
    values = [v - (1 << 40) for v in rng.sample(range(1 << 12), 700)] + [0, 7, 63]
    rows = [(v, rng.randrange(10_000)) for v in values + values[:50]]
    got = near_counts(spark.createDataFrame(rows, "fingerprint long, id long")).collect()
    near = {a: {b for b in values if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3} for a in values}
    assert {r.fingerprint: (r.near_id, r.n_near) for r in got} == {
        a: (min(i for v, i in rows if v in near[a]), len(near[a]) - 1) for a in values}
