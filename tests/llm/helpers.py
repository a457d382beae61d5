"""Small document tables for the tests of the text operators."""

from __future__ import annotations

import re

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """rows of (doc_id, text[, source]); the other columns follow from them."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, DOCS)


def saved(df, folder: str, name: str = "documents") -> str:
    """The folder, after writing the table to it as a job's input."""
    df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
