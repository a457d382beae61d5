"""Preparing a document table for training, stage by stage.

Every stage takes the rows its predecessor kept and returns the columns of
``documents``; the last one adds how often the mix takes a document. Between stages
the rows are written to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import mixture, near_copies, overlap, personal, toxicity
from tremor.llm.tables import read, staged, text_or_empty


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored below one half by a model fitted to the labelled ones."""
    labels = read(spark, tables_dir, "labels", "doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.fit(docs, labels), *docs.columns)
    return scored.filter("score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies; repeated rows count as one."""
    keys = [F.coalesce("doc_id", F.lit(-1)).alias("_id"),
            F.col("doc_id").isNull().alias("_none"), "text_hash"]
    kept = near_copies.near_copies(docs).filter("keeper").select(*keys).distinct()
    rows = docs.withColumn("text_hash", F.xxhash64(text_or_empty())).select(*keys, *docs.columns)
    names = ["_id", "_none", "text_hash"]
    return rows.join(kept, names, "left_semi").dropDuplicates(names).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    benchmark = read(spark, tables_dir, "benchmark", "item_id", "text")
    found = overlap.find_overlap(docs, benchmark)
    return found.filter(~overlap.contaminated()).select(*docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    masked = personal.mask(personal.find_personal(docs, *docs.columns))
    length = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the mix, with ``copies``, the times each is taken."""
    return mixture.mix(docs).filter("copies > 0").select(*docs.columns, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark overlap", drop_contaminated),
    ("personal data", mask_personal),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` after all stages."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
