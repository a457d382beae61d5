"""Toxicity scores from boosted trees over a few dense features.

A lexicon of words and word beginnings that mark toxic texts is learned from
labelled documents; a starting list of English insults seeds it. The trees see how
dense lexicon hits are, how many stand near a second-person pronoun, capitals,
punctuation and obfuscated spellings. Isotonic regression turns their output into
probabilities. Fitting uses a bounded sample of labelled documents, gathered as
features; scoring is one pass over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tremor.llm import words as W
from tremor.llm.labelled import fold, sample
from tremor.llm.tables import read

INSULTS = ("clown", "disgusting", "dumb", "fool", "garbage", "idiot", "loser", "moron",
           "pathetic", "scum", "stupid", "trash", "ugly", "worthless")
SECOND_PERSON = ("you", "your", "yours", "du", "dich", "dir", "dein", "tu", "toi", "vous",
                 "votre", "usted", "ti", "tus")
#: Digits and signs that stand for letters in obfuscated words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "$": "s", "@": "a"}
FOLD = W.LOWER.copy()
MEMBER = W.ALNUM.copy()
for sign, letter in DISGUISES.items():
    FOLD[ord(sign)] = ord(letter)
    MEMBER[ord(sign)] = True
#: Bytes of the word beginnings that the lexicon may hold.
BEGINNINGS = (4, 5)
LEXICON_SIZE = 512
#: Labelled documents that fitting uses at most.
SAMPLE_ROWS = 20_000


def known(words: tuple[str, ...]) -> np.ndarray:
    column = pa.array(words)
    return np.concatenate([W.words(t, MEMBER, FOLD).hash for t in W.slices(column)])


def entries(texts: W.Texts, found: W.Words) -> list[np.ndarray]:
    """Lexicon keys of every word: the word itself and its beginnings."""
    data = FOLD[texts.data]
    keys = [found.hash]
    for n in BEGINNINGS:
        head = W.hashes(data, found.start, np.minimum(found.start + n, found.end))
        keys.append(W.mix(head + np.uint64(n)))
    return keys


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are in the table; a bitmap settles most of them."""
    coarse = np.zeros(1 << 16, bool)
    coarse[table & np.uint64(0xFFFF)] = True
    out = coarse[keys & np.uint64(0xFFFF)]
    out[out] = np.isin(keys[out], table)
    return out


def features(texts: W.Texts, lexicon: np.ndarray, persons: np.ndarray) -> np.ndarray:
    """One row per text: hits, hit density, hits near a second-person pronoun and
    their density, disguised hits, disguised words, then the structure statistics."""
    found = W.words(texts, MEMBER, FOLD)
    count = np.maximum(np.diff(found.at), 1)
    hit = np.zeros(len(found.hash), bool)
    for keys in entries(texts, found):
        hit |= contains(lexicon, keys)
    person = np.concatenate([[0], np.cumsum(contains(persons, found.hash))])
    at = np.arange(len(hit))
    first = np.repeat(found.at[:-1], np.diff(found.at))
    last = np.repeat(found.at[1:], np.diff(found.at))
    near = hit & (person[np.minimum(at + 6, last)] > person[np.maximum(at - 5, first)])
    letters = W.ALNUM[texts.data] & ~((texts.data >= 0x30) & (texts.data <= 0x39))
    lettered = np.concatenate([[0], np.cumsum(letters)])
    inside = lettered[found.end] - lettered[found.start]
    disguised = (inside > 0) & (inside < found.end - found.start)
    per_text = lambda mask: W.per_text(mask, found.at)
    return np.column_stack([
        per_text(hit), per_text(hit) / count, per_text(near), per_text(near) / count,
        per_text(hit & disguised), per_text(disguised) / count,
        W.structure(texts, W.words(texts))])


class Trees(NamedTuple):
    """Complete binary trees of one depth: a row goes right where its feature
    exceeds the limit."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def sum(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x))
        for feature, limit, leaf in zip(*self):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
            out += leaf[node - len(feature)] if node.size else 0
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3,
              rate: float = 0.3, bins: int = 32) -> Trees:
    """Boosted trees for the logistic loss, splits searched in quantile bins."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1])) for c in x.T]
    codes = np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])
    inner, margin, made = 2 ** depth - 1, np.zeros(len(x)), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p) + 1e-6
        node = np.zeros(len(x), np.int64)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            base, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for f, c in enumerate(cuts):
                cell = (node - base) * (bins + 1) + codes[:, f]
                g, h = (np.bincount(cell, w, width * (bins + 1)).reshape(width, -1).cumsum(1)
                        for w in (slope, curve))
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = (g ** 2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1)
                        - g_all ** 2 / (h_all + 1))[:, :len(c)]
                top = gain.argmax(1)
                for k in np.flatnonzero(gain.max(1) > best):
                    best[k], feature[base + k], limit[base + k] = gain[k, top[k]], f, c[top[k]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
        node -= inner
        leaf = rate * (np.bincount(node, slope, inner + 1)
                       / (np.bincount(node, curve, inner + 1) + 1))
        margin += leaf[node]
        made.append((feature, limit, leaf))
    return Trees(*map(np.array, zip(*made)))


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing function of x nearest to y, pulled off 0 and 1."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []
    for a, b in zip(x[order], y[order]):
        blocks.append([a, a, b, 1.0])
        while len(blocks) > 1 and (blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]
                                   or blocks[-2][1] == blocks[-1][0]):
            low, high = blocks[-2], blocks.pop()
            blocks[-1] = [low[0], high[1], low[2] + high[2], low[3] + high[3]]
    at = np.array([v for b in blocks for v in b[:2]])
    return at, np.repeat([(b[2] + 0.5 * y.mean()) / (b[3] + 0.5) for b in blocks], 2)


class Model(NamedTuple):
    lexicon: np.ndarray
    persons: np.ndarray
    trees: Trees
    at: np.ndarray
    probability: np.ndarray

    def score(self, texts: W.Texts) -> np.ndarray:
        margin = self.trees.sum(features(texts, self.lexicon, self.persons))
        return np.interp(margin, self.at, self.probability)


def learn_lexicon(rows: DataFrame, label: str) -> np.ndarray:
    """Keys found in at least five toxic texts and there over 20 times as often as
    elsewhere, the strongest first, with the listed insults."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for texts in W.slices(batch.column(0)):
                found = W.words(texts, MEMBER, FOLD)
                text_of = np.repeat(np.arange(len(texts.at) - 1), np.diff(found.at))
                for keys in entries(texts, found):
                    pairs = np.unique(np.column_stack([text_of.astype(np.uint64), keys]), axis=0)
                    marked = toxic[texts.first + pairs[:, 0].astype(np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pairs[:, 1].view(np.int64)), pa.array(marked.astype(np.int64))],
                        ["key", "toxic"])

    total = rows.agg(F.sum(label).alias("toxic"), F.count(label).alias("n")).first()
    bad, good = (total["toxic"] or 0) + 1, total["n"] - (total["toxic"] or 0) + 1
    ratio = ((F.col("bad") + 0.5) / bad) / ((F.col("n") - F.col("bad") + 0.5) / good)
    top = (rows.select("text", label).mapInArrow(count, "key long, toxic long").groupBy("key")
           .agg(F.sum("toxic").alias("bad"), F.count("toxic").alias("n"))
           .filter((F.col("bad") >= 5) & (ratio > 20))
           .orderBy((F.col("bad") * F.log(ratio)).desc(), "key").limit(LEXICON_SIZE).collect())
    return np.union1d(np.array([r.key for r in top], np.int64).view(np.uint64), known(INSULTS))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic",
        usable: Column | None = None, rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents: the lexicon on all of them, the
    trees on one half, the calibration on the other. Without labels the insults
    alone decide."""
    chosen = sample(docs, labels, label, usable, rows)
    half = F.xxhash64(F.lit(7), "doc_id") % 2 == 0
    lexicon, persons = learn_lexicon(chosen, label), known(SECOND_PERSON)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in W.slices(batch.column(0)):
                x = features(t, lexicon, persons)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(x)), batch.column(1)[t.first:t.last],
                     batch.column(2)[t.first:t.last]], ["x", "y", "half"])

    got = (chosen.select("text", label, half.alias("half"))
           .mapInArrow(describe, "x array<double>, y int, half boolean").toPandas())
    width = len(features(next(W.slices(pa.array([""]))), lexicon, persons)[0])
    seed = np.zeros((2, width))
    seed[1, :4] = 5, 0.1, 1, 0.02
    x = np.vstack([seed, *got.x])
    y = np.concatenate([[0, 1], got.y])
    first = np.concatenate([[True, True], got.half.astype(bool)])
    learn = ~first
    learn[:2] = True
    trees = fit_trees(x[learn], y[learn])
    return Model(lexicon, persons, trees, *isotonic(trees.sum(x[first]), y[first]))


def score(docs: DataFrame, model: Model, *columns: str) -> DataFrame:
    """The named ``columns`` of ``docs`` (text, ...) and ``score`` (0 to 1) of every
    text; a null text counts as empty. A column named score is replaced."""
    columns = [c for c in columns if c.lower() != "score"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in W.slices(batch.column(0)):
                part = batch.slice(t.first, t.last - t.first)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(model.score(t))],
                                                 [*columns, "score"])

    kept = docs.select(*columns)
    return docs.select(F.col("text").alias("_text"), *columns).mapInArrow(
        rate, StructType([*kept.schema, StructField("score", DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in five is never learned from."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    labels = read(spark, tables_dir, "labels", "doc_id", "toxic")
    scored = score(docs, fit(docs, labels, usable=fold(5) != 0), "doc_id")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
