"""Text probabilities against plain counts, and the trained model on held-out texts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import documents, saved, words
from tremor.llm import entropy, fluency

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [*words((text or "").translate(LOWER)), None]


def base(rows):
    held = lambda i: zlib.crc32(str(i).encode() if i is not None else b"") % 10 == 0
    counts = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    total = sum(counts.values())
    mass = total + 0.1 * (len(counts) + 1)
    return total, [(i, held(i), len(tokens(text)), sum(t in counts for t in tokens(text)),
                    sum(math.log10((counts[t] + 0.1) / mass) for t in tokens(text)))
                   for i, text in rows]


def prose(n):
    """Made-up sentences in which most words follow from the word before."""
    rng = random.Random(4)
    follow = {w: rng.sample(range(200), 3) for w in range(200)}
    for _ in range(n):
        w, out = rng.randrange(200), []
        for _ in range(rng.randrange(5, 120)):
            out.append(f"w{w}" if rng.random() > 0.02 else f"Rare{rng.randrange(500)}")
            w = rng.choice(follow[w])
        yield " ".join(out)


@pytest.mark.parametrize("head", [fluency.HEAD, 60])
def test_scores(spark, scratch_dir, monkeypatch, head):
    rows = list(enumerate(prose(1500), 1)) + [
        (None, "Ä w1\tW2"), (-5, None), (-6, ""), (-7, "new words"), (-8, "w3 w4"), (-8, "w3 w4")]
    monkeypatch.setattr(fluency.vocabulary, "__defaults__", (head,))
    folder = saved(documents(spark, rows).repartition(4), scratch_dir)
    got = fluency.document_fluency(spark, folder).toPandas()
    total, want = base(rows)
    assert (got.train_tokens == total).all() and len(got) == len(want)
    key = lambda r: (r[0] is None or r[0] != r[0], r[0] or 0)
    mine = sorted(zip(got.doc_id, got.held_out, got.n_tokens, got.n_known, got.base_score), key=key)
    for a, b in zip(mine, sorted(want, key=key)):
        assert a[1:4] == b[1:4] and math.isclose(a[4], b[4], rel_tol=1e-9)
    if head == fluency.HEAD:
        held = got[got.held_out]
        assert held.score.sum() > 0.9 * held.base_score.sum()


def test_probabilities_sum_to_one():
    counts = np.array([50, 20, 5, 1])
    model = entropy.untrained(counts, 0.3)
    rng = np.random.default_rng(1)
    model = model._replace(weight=rng.normal(size=model.weight.shape).astype(np.float32))
    codes = np.array([0, 1, 2, 3, entropy.REST])
    found = np.repeat(entropy.features(np.array([7, 9], np.uint64), np.array([0, 2]))[:, 1:], 5, 1)
    assert abs((10 ** model.log10(found, codes)).sum() - 1) < 1e-5


def test_every_token_trains_every_digit():
    tokens = np.arange(3000, dtype=np.uint64) % np.uint64(7) + np.uint64(5)
    codes = (tokens % np.uint64(5)).astype(np.int64)
    trainer = entropy.Trainer(entropy.untrained(np.full(5, 600), 0.3), len(tokens))
    trainer.learn(entropy.features(tokens, np.array([0, 3000])), codes)
    assert trainer.seen.sum() == 3 * entropy.DIGITS * len(tokens)


@pytest.mark.parametrize("rows", [[], [(6, None)]])
def test_tables_without_words(spark, scratch_dir, rows):
    got = fluency.document_fluency(spark, saved(documents(spark, rows), scratch_dir)).collect()
    assert len(got) == len(rows)
