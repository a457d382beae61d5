"""Probabilities of whole texts under a language model trained on the table itself.

Words are counted over all training texts. Each task then trains a copy of the model on its
share of them, and the copies are averaged, each row of weights by how often a task met it.
Texts are scored in one pass; the commonest words travel to all tasks, and the counts of all
other words are joined to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import entropy
from tremor.llm import words as W
from tremor.llm.entropy import REST, SMOOTH, Model, Trainer
from tremor.llm.labelled import fold
from tremor.llm.tables import read, staged

#: The token after each text's last word.
END = np.uint64(2)
#: Words whose counts every task holds at most; their number must not grow with the texts.
HEAD = 1 << 18
#: Distinct words that a counting task holds before it merges or passes them on.
HELD = 1 << 21
#: Tokens that one copy of the model learns from, so that copies stay few.
TASK_TOKENS = 8_000_000
#: Rows of weights that are averaged together.
BLOCK = 1 << 11


class Vocabulary(NamedTuple):
    """Hashes (rising), counts and codes of the commonest words; the number of all tokens
    and distinct words; and the lowest count whose words are all among the commonest."""

    words: np.ndarray
    counts: np.ndarray
    codes: np.ndarray
    tokens: int
    types: int
    least: int

    @property
    def mass(self) -> float:
        return self.tokens + SMOOTH * (self.types + 1)

    @property
    def rest(self) -> float:
        """Smoothed count of all words without a code, and of one never seen."""
        coded = self.codes < REST
        return (self.tokens - int(self.counts[coded].sum())
                + SMOOTH * (self.types - int(coded.sum()) + 1))

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and counts of tokens; a word beyond the commonest has count -1."""
        if not len(self.words):
            return np.full(len(tokens), REST), np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        found = self.words[at] == tokens
        return np.where(found, self.codes[at], REST), np.where(found, self.counts[at], -1)


def tokens_of(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text, an end after each; where texts begin."""
    found, n = W.words(texts, W.PLAIN, W.LOWER), len(texts.at) - 1
    tokens = np.full(len(found.hash) + n, END)
    tokens[np.arange(len(found.hash)) + np.repeat(np.arange(n), np.diff(found.at))] = found.hash
    return tokens, found.at + np.arange(n + 1)


def merged(words: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(words), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """word (its hash) and n, over all texts of the only column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, held = [], [], 0
        pack = lambda w, n: pa.RecordBatch.from_arrays(
            [pa.array(w.view(np.int64)), pa.array(n)], ["word", "n"])
        for batch in batches:
            for t in W.slices(batch.column(0)):
                distinct, n = np.unique(tokens_of(t)[0], return_counts=True)
                words.append(distinct)
                counts.append(n)
                held += len(distinct)
                if held > HELD:
                    word, n = merged(words, counts)
                    words, counts, held = [word], [n], len(word)
                    if 2 * held > HELD:
                        yield pack(word, n)
                        words, counts, held = [], [], 0
        if words:
            yield pack(*merged(words, counts))

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counted: DataFrame, head: int = HEAD) -> Vocabulary:
    """The commonest words: as many whole steps of the logarithmic count as hold ``head``."""
    step = F.floor(F.log2("n") * 16)
    sizes = (counted.groupBy(step.alias("step"))
             .agg(F.count(F.lit(1)).alias("types"), F.sum("n").alias("tokens"),
                  F.min("n").alias("least")).toPandas().sort_values("step", ascending=False))
    fitting = sizes[sizes.types.cumsum() <= head]
    least = int(fitting.least.min()) if len(fitting) else 1 << 62
    top = counted.filter(F.col("n") >= least).toPandas().sort_values(
        ["n", "word"], ascending=[False, True])
    words = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    codes = np.minimum(np.arange(len(words)), REST)
    return Vocabulary(words[order], top.n.to_numpy(np.int64)[order], codes[order],
                      int(sizes.tokens.sum()), int(sizes.types.sum()), least)


def train(texts: DataFrame, known: Vocabulary) -> Model:
    """One pass of gradient steps over all texts of the only column."""
    order = np.argsort(known.codes, kind="stable")[:REST]
    start = entropy.untrained(known.counts[order], known.rest)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start, known.tokens)
        for batch in batches:
            for t in W.slices(batch.column(0)):
                tokens, at = tokens_of(t)
                trainer.learn(entropy.features(tokens, at), known.look_up(tokens)[0])
        if trainer.batches:
            weight, seen = trainer.model.weight.astype(np.float16), trainer.seen
            for i in range(0, len(seen), BLOCK):
                yield packed(i // BLOCK, weight[i:i + BLOCK], seen[i:i + BLOCK])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for block, weight, seen in zip(*(c.to_pylist() for c in batch.columns)):
                seen = np.frombuffer(seen, np.int64)
                weight = np.frombuffer(weight, np.float16).reshape(len(seen), -1)
                w, n = total.get(block, (0.0, 0))
                total[block] = w + seen[:, None] * weight.astype(float), n + seen
        for block, (w, n) in total.items():
            yield packed(block, (w / np.maximum(n, 1)[:, None]).astype(np.float32), n)

    def packed(block: int, weight: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.array([weight.tobytes()]), pa.array([seen.tobytes()])],
            ["block", "weight", "seen"])

    schema = "block long, weight binary, seen binary"
    copies = texts.coalesce(max(1, known.tokens // TASK_TOKENS)).mapInArrow(learn, schema)
    blocks = copies.repartition("block").mapInArrow(average, schema).collect()
    weight = start.weight.copy()
    for b in blocks:
        rows = np.frombuffer(b.weight, np.float32).reshape(-1, entropy.BASE)
        weight[b.block * BLOCK:b.block * BLOCK + len(rows)] = rows
    return start._replace(weight=weight)


def score(docs: DataFrame, counted: DataFrame, known: Vocabulary, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row of ``docs`` (doc_id, text).

    Scores are logarithms to base ten. ``base_score`` comes from the smoothed word counts
    alone. A null text counts as empty; it still has its end.
    """
    rest = np.log10(known.rest)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in W.slices(batch.column(1)):
                tokens, at = tokens_of(t)
                codes, counts = known.look_up(tokens)
                rare = counts < 0
                own = np.log10(np.where(rare, 0, counts) + SMOOTH)
                points = model.log10(entropy.features(tokens, at), codes)
                points += np.where(codes == REST, own - rest, 0)
                text = np.repeat(np.arange(len(at) - 1), np.diff(at))[rare]
                ends = np.searchsorted(text, np.arange(len(at))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[t.first:t.last], pa.array(np.diff(at)),
                     pa.array(W.per_text(~rare, at).round().astype(np.int64)),
                     pa.array(W.per_text(own, at) - np.diff(at) * np.log10(known.mass)),
                     pa.array(W.per_text(points, at)),
                     pa.ListArray.from_arrays(pa.array(ends),
                                              pa.array(tokens[rare].view(np.int64)))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    kept = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    rated = staged(docs.select("doc_id", "text").mapInArrow(rate, f"{kept}, rare array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "fluency-texts")
    # Rare words counted as never seen so far; those that were seen make up the difference.
    gain = F.log10(F.col("n") + SMOOTH) - np.log10(SMOOTH)
    more = (rated.select("row", F.explode("rare").alias("word"))
            .join(counted.filter(F.col("n") < known.least), "word")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(gain).alias("gain")))
    add = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return rated.drop("rare").join(more, "row", "left").select(
        "doc_id", "n_tokens", add("n_known", "more"), add("base_score", "gain"),
        add("score", "gain"))


def document_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document; one in ten is never learned from."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    texts = docs.filter(fold(10) != 0).select("text")
    counted = staged(count_words(texts), "fluency-words")
    known = vocabulary(counted)
    scored = score(docs, counted, known, train(texts, known))
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(known.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
