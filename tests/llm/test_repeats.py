"""Removed passages against a count of all 200-byte strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.helpers import documents, saved
from tremor.llm.repeats import Family, Starts, document_repeats, gather, reduced, scan


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def test_every_repeated_byte_goes(spark, scratch_dir):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    shared = [some(n) for n in (180, 199, 230, 700)]
    texts = [some(rng.randrange(400)) + rng.choice(shared) + some(rng.randrange(300)) for _ in range(60)]
    copy = some(1500)
    texts += [copy, copy[:700] + "!" + copy[700:], copy[:150] + "?" + copy[150:], copy, copy[300:520]]
    texts += ["x" * 900, "ab" * 130, None, "", some(199), ("0123456789" * 7 + "-") * 5, some(150) * 3]
    got = document_repeats(spark, saved(documents(spark, list(enumerate(texts))), scratch_dir))
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()}
    assert len(rows) == len(texts)
    for i, want in enumerate(plain(texts)):
        assert rows[i] == want, (i, texts[i])


def test_a_passage_of_many_texts_is_held_once():
    rng = np.random.default_rng(3)
    shared, ranges, sent, everything = np.arange(1, 31, dtype=np.uint64), 3, [], []
    for task in range(40):
        own = rng.integers(100, 4000, (50, 20)).astype(np.uint64)
        codes = np.hstack([own, np.tile(shared, (50, 1))])
        ids = np.repeat(np.arange(50) + 50 * task - 1000, 50)
        at = np.tile(np.arange(50) * 300, 50)
        sent.append(reduced(codes.ravel(), ids, at, ranges))
        everything += zip(codes.ravel().tolist(), ids.tolist(), at.tolist())
        held = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64)
                               for name in ("codes", "known") for v in sent[-1].column(name)])
        assert len(held) == len(set(codes.ravel().tolist()))
    times = Counter(code for code, _, _ in everything)
    got = []
    for k in range(ranges):
        rows = (b.filter(np.equal(b.column("part").to_numpy(), k)) for b in sent)
        for b in scan(rows, 1):
            for text, starts in zip(*gather(pa.Table.from_batches([b])).columns):
                got += [(text.as_py(), int(s)) for s in np.frombuffer(starts.as_buffer(), np.uint32)]
    assert sorted(got) == sorted((i, a) for code, i, a in everything if times[code] > 1)


def test_levels_grow_with_distinct_passages_only():
    family, told = Family(), 0
    for text in range(200):
        codes = np.append(np.arange(50), 1000 + text).astype(np.uint64)
        found = family.add(Starts(codes, np.full(51, text), np.arange(51), np.zeros(51, bool)))
        told += sum(len(ids) for ids, _ in found)
    assert sum(len(level.codes) for level in family.levels) == 250
    assert told == 200 * 50
