"""Labelled documents for fitting classifiers, and the folds that stay unseen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """crc32 of the id's text, modulo ``folds``; a missing id counts as empty text."""
    text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column | None,
           rows: int, *columns: str) -> DataFrame:
    """doc_id, text, further ``columns`` and ``label`` of at most ``rows`` labelled documents.

    The rows with the smallest hashes are taken, so the choice does not depend on
    order or partitions, and their bounded number lets the join send them to
    every executor instead of shuffling the texts. Missing labels are left out.
    """
    usable = F.lit(True) if usable is None else usable
    chosen = (labels.filter(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias(label))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text", *columns).join(F.broadcast(chosen), "doc_id")
