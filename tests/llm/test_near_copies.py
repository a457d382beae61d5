"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa

from tests.llm.helpers import documents, saved, words
from tremor.llm import components as linking
from tremor.llm import near_copies as module
from tremor.llm.components import components
from tremor.llm.near_copies import document_near_copies, near_copies, parities


def shingles(text):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def plain_groups(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, (_, s) in enumerate(sets):
        for b, (_, t) in enumerate(sets[:a]):
            if s and t and 100 * len(s & t) >= 75 * len(s | t):
                root[find(a)] = find(b)
    groups: dict = {}
    for a, (i, _) in enumerate(sets):
        groups.setdefault(find(a), []).append(i)
    return [(i, len(s), min(groups[find(a)])) for a, (i, s) in enumerate(sets)]


def test_groups_match_all_pairs(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 8)
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(300))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(3, 80)))) for i in range(60)]
    base = [word() for _ in range(120)]
    for i in range(160):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = word()
        rows.append((500 - i, "\n".join(copy).upper()))
    rows += [(900, None), (901, " \t"), (902, "one two"), (903, "One  TWO"), (904, "x " * 3000)]
    got = document_near_copies(spark, saved(documents(spark, rows + rows[70:72]), scratch_dir))
    want = plain_groups(rows + rows[70:72])
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == sorted(want)


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for size in (1, 30, 400, 5000):
        a = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        b = np.concatenate([a[size // 5:], rng.integers(0, 1 << 63, size // 7, np.uint64)])
        x, y = parities(np.concatenate([a, b]), np.array([0, len(a), len(a), len(a) + len(b)]))
        flips = int(np.bitwise_count(x ^ y).sum())
        assert flips <= len(np.setxor1d(a, b))
        assert flips > 0 or size == 1


def test_one_keeper_per_group_and_odd_rows(spark):
    text = "the same text in many rows of the table"
    rows = [(None, text), (4, text), (4, text + " again"), (3, text), (None, None), (None, "")]
    got = near_copies(documents(spark, rows)).collect()
    assert sorted((r.component_id is None, r.keeper) for r in got) == [
        (False, False), (False, False), (False, False), (False, True), (True, True), (True, True)]
    assert near_copies(documents(spark, rows).limit(0)).count() == 0


def test_copies_without_ids_are_linked(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text), (4, text + " end"), (4, text + " end"), (9, text + " end")]
    got = near_copies(documents(spark, rows)).collect()
    assert sorted((r.component_id, r.n_shingles, r.keeper) for r in got) == [
        (4, 56, False), (4, 56, False), (4, 57, False), (4, 57, True), (4, 57, True)]


def test_comparisons_move_the_sets_of_pairs_only(spark, monkeypatch):
    plans, original = [], module.confirmed

    def confirmed(*args):
        found = original(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(module, "confirmed", confirmed)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = " ".join(f"w{i}" for i in range(60))
        near_copies(documents(spark, [(i, f"{text} {i}") for i in range(5)]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert [p.count("Exchange hashpartitioning(b#") for p in plans[1:module.PIVOT_ROUNDS]] == [1, 1]


def test_links_are_computed_once(spark, monkeypatch):
    plans = []

    def staged(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.localCheckpoint()

    monkeypatch.setattr(linking, "staged", staged)
    links = spark.range(3).selectExpr("id as a", "id + 1 as b").mapInArrow(lambda batches: batches, "a long, b long")
    assert {r.root for r in components(links).collect()} == {0}
    assert plans[0].count("MapInArrow") == 1


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 9)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {7: 7, 9: 7}


def test_the_sketch_rules_out_fewer_true_links_than_the_bands():
    size, share = module.COORDINATES, 0.25
    lost = sum(math.comb(size, k) * share ** k * (1 - share) ** (size - k)
               for k in range(module.MOST_DIFFERENT + 1, size + 1))
    assert lost < (1 - 0.75 ** module.ROWS) ** module.BANDS / 10


def test_pairs_with_many_unlike_coordinates_are_still_compared():
    def node(number, unlike):
        nibbles = [int("1" * max(0, min(16, unlike - 16 * i)) or "0", 16) for i in range(4)]
        return {"node": number, "root": number, "n_shingles": 100, "inner": False,
                "bits": nibbles + [0] * module.PARITIES}

    a, b = pa.array([node(1, 0)]), pa.array([node(2, 31), node(3, 60)])
    assert module.allowed(a, b, 75).tolist() == [[True, False]]
