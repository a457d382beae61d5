"""Proofs of documents against a plain tree over the same rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from tests.llm.helpers import documents, saved
from tremor.llm import manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, lower=False):
    values = dict(row, text=row["text"] and "".join(
        c.lower() if lower and c < "\x80" else c for c in row["text"]))
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}"
                     for v in (values[k] for k in manifest.FIELDS)))


def climb(nodes):
    """The top of a tree, and each leaf's siblings with its place among them."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at):
            run = i // 8 * 8
            way.append((i % 8, nodes[run:i] + nodes[i + 1:run + 8]))
        nodes = [h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], ways


def expected(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"])
              for lang in langs]
    trees = [climb([leaf(r) for r in group]) for group in groups]
    root, upper = climb([top for top, _ in trees])
    out = {}
    for group, (top, ways), above in zip(groups, trees, upper):
        for row, way in zip(group, ways):
            node = leaf(row, zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0)
            for slot, others in way + above:
                node = h("".join(others[:slot] + [node] + others[slot:]))
            proof = h("".join(x for _, others in way + above for x in others))
            out[row["doc_id"]] = (leaf(row), top, root, proof, node, node == root)
    return out


def check(spark, rows, scratch_dir, depth=4):
    docs = spark.createDataFrame([tuple(r) for r in rows], documents(spark, [(0, "")]).schema)
    folder = saved(docs.repartition(3), scratch_dir)
    got = manifest.document_proofs(spark, folder, depth).collect()
    want = expected([r.asDict() for r in docs.collect()])
    assert len(got) == len(want)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want


@pytest.mark.parametrize("depth", [1, 4])
def test_proofs_against_plain_trees(spark, scratch_dir, depth):
    langs = [None, "", "en", "en", "en", "fr", "é", "=", "-"]
    rows = [(i * i - 50, None if i % 7 == 0 else f"Text Ä {i}" * (i % 5), langs[i % 9],
             None if i % 11 == 0 else "Web", None if i % 13 == 0 else i) for i in range(300)]
    rows += [(i, "lone", "xx", "w", 1) for i in [10 ** 15 + 1]]
    check(spark, rows, scratch_dir, depth)


@pytest.mark.parametrize("rows", [[], [(3, "Lone", "en", "w", 4)],
                                  [(3, "A", "en", "w", 1), (4, "A", "fr", "w", 1)]])
def test_small_trees(spark, scratch_dir, rows):
    if rows:
        check(spark, rows, scratch_dir)
    else:
        folder = saved(documents(spark, rows), scratch_dir)
        assert manifest.document_proofs(spark, folder).count() == 0


def test_missing_and_repeated_ids(spark, scratch_dir):
    rows = [(None, "A"), (None, "B"), (7, "C"), (7, "C"), (1 << 60, None)]
    got = manifest.document_proofs(spark, saved(documents(spark, rows), scratch_dir)).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 0, 7, 7, 1 << 60]
    assert len({r.root for r in got}) == 1
    assert all(r.verified for r in got if r.doc_id is None)
