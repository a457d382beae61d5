"""Held-out accuracy of the quality and toxicity scores, and their odd inputs."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.llm.helpers import documents, saved
from tremor.llm.quality import WORD_BITS, Machine, document_quality
from tremor.llm.toxicity import document_toxicity, fit_trees, isotonic


def held_out(spark, job, label):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = job(spark, folder).filter("held_out").join(labels, "doc_id")
    return got.select("score", label).toPandas().dropna()


def auc(frame, label):
    rank = frame.score.rank()
    good = frame[label] == 1
    return ((rank[good].sum() - good.sum() * (good.sum() + 1) / 2)
            / (good.sum() * (~good).sum()))


def test_quality_of_unseen_documents(spark):
    assert auc(held_out(spark, document_quality, "quality"), "quality") > 0.95


def test_toxicity_of_unseen_documents(spark):
    got = held_out(spark, document_toxicity, "toxic")
    assert auc(got, "toxic") > 0.93
    assert got[got.toxic == 0].score.ge(0.5).mean() < 0.01


@pytest.mark.parametrize("job", [document_quality, document_toxicity])
def test_missing_texts_ids_and_labels(spark, scratch_dir, job):
    docs = documents(spark, [(1, None), (None, "a b"), (2, ""), (2, ""), (3, "x" * 3_000_000)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    saved(docs, scratch_dir)
    saved(labels, scratch_dir, "labels")
    got = job(spark, scratch_dir).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 and r.held_out is not None for r in got)
    saved(docs.limit(0), scratch_dir)
    assert job(spark, scratch_dir).count() == 0


def test_pair_identity_equals_the_sum_over_pairs():
    rng, n = np.random.default_rng(3), (1 << WORD_BITS) + 2
    m = Machine(0.1, rng.normal(size=n) * .1, rng.normal(size=(n, 8)) * .1, np.zeros(2), np.ones(2))
    buckets, stats = np.array([5, 9, 77]), np.array([[0.4, -0.2]])
    x = {b: 1 / np.sqrt(3) for b in buckets} | {n - 2: 0.4, n - 1: -0.2}
    plain = m.bias + sum(m.weight[i] * v for i, v in x.items())
    plain += sum(m.vector[i] @ m.vector[j] * x[i] * x[j] for i in x for j in x if i < j)
    assert np.isclose(m.score(buckets, np.array([0, 3]), stats)[0], 1 / (1 + np.exp(-plain)))


def test_trees_learn_an_interaction_and_isotonic_never_falls():
    rng = np.random.default_rng(2)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > .5) ^ (x[:, 1] > .3)).astype(float)
    margin = fit_trees(x, y).sum(x)
    assert ((margin > 0) == y).mean() > 0.97
    at, p = isotonic(margin, y)
    assert (np.diff(at) >= 0).all() and (np.diff(p) >= 0).all()
