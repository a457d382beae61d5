"""The stages together: planted rows go, clean ones stay."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.helpers import documents, saved


def test_stages_take_effect(spark, scratch_dir):
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(9999)) for _ in range(n))
    clean = [(i, text(60), "ab"[i % 2]) for i in range(80)]
    passage = text(40)
    # Made-up insults and personal data for the test.
    rows = clean + [(100, "you stupid idiot, worthless loser " * 3 + text(30)),
                    (101, clean[5][1] + " more"), (102, text(9) + " " + passage),
                    (103, text(50) + " mail jo@mail.com"), (104, None), (None, text(50))]
    folder = saved(documents(spark, rows + rows[:1]), scratch_dir)
    labels = [(i, 1, int(i == 100)) for i in range(101)]
    saved(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), folder, "labels")
    saved(spark.createDataFrame([(1, passage)], "item_id long, text string"), folder, "benchmark")
    docs = documents(spark, rows + rows[:1])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == set(range(80)) | {103, 104, None} and docs.count() == 83
    assert left[103].endswith("mail <email>")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*columns, "copies"] and mixed.count() > 0
