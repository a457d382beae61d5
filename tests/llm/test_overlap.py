"""Benchmark runs in texts against a plain search, and the index itself."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.helpers import documents, saved
from tremor.llm import overlap


def tokens(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(text, items, window=13):
    words = tokens(text)
    hit, found = set(), set()
    for item, phrase in items:
        p = tokens(phrase)
        k = min(len(p), window)
        runs = {tuple(p[i:i + k]) for i in range(len(p) - k + 1)} if p else set()
        for i in range(len(words) - k + 1):
            if tuple(words[i:i + k]) in runs:
                hit.update(range(i, i + k))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_hits_match_a_plain_search(spark, scratch_dir, monkeypatch, block):
    monkeypatch.setattr(overlap, "BLOCK_WORDS", block)
    rng = random.Random(8)
    some = lambda n, of=6: " ".join(rng.choice(["Ab", "cd,", "é1", "x.y", "zz", "Q"][:of]) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([30, 13, 12, 3, 14, 40, 20])]
    items += [(10, None), (11, " ... "), (12, items[0][1]), (12, items[0][1])]
    rows = [(i, some(rng.randrange(0, 60))) for i in range(60)]
    rows += [(100 + i, some(9) + " " + items[i % 7][1].upper() + "! " + some(i, 2)) for i in range(40)]
    rows += [(200, None), (201, ""), (202, items[5][1]), (202, items[5][1]), (203, "ab " * 4000)]
    saved(documents(spark, rows), scratch_dir)
    saved(spark.createDataFrame(items, "item_id long, text string"), scratch_dir, "benchmark")
    got = overlap.document_overlap(spark, scratch_dir).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        n, hit, found = plain(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for top in (2, 5, 1000):
        text = np.concatenate([rng.integers(0, top, 300), np.ones(80, int), rng.integers(0, top, 99)])
        plain_order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert overlap.suffix_array(text).tolist() == plain_order
