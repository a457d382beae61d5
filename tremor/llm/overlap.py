"""Benchmark passages in training texts, found with an FM-index per shard.

Each task turns consecutive texts into shards of bounded size. A shard is indexed by
its suffix array over words: the Burrows-Wheeler transform as a wavelet matrix, and
sampled suffix positions. Every run of 13 words of the benchmark is then searched
backwards, one word per step for all runs at once; the matching rows are walked to
the nearest sampled position, and the runs found in a text merge into spans.

Texts are never shuffled. The benchmark is sent to the executors in blocks of at most
``BLOCK_WORDS`` words, one pass over the texts per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import words as W
from tremor.llm.tables import read, staged

WINDOW = 13
SHARD_BYTES = 4 << 20
BLOCK_WORDS = 1 << 20
#: Every so many positions of a shard's text, and each text's start, are sampled.
SAMPLING = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` (non-negative) by the suffix that starts there.

    Orders by three symbols first, then doubles the compared length; only suffixes
    that still tie are sorted again.
    """
    n = len(symbols)
    padded = np.zeros(n + 2, np.uint64)
    padded[:n] = symbols + 1
    if n < 1 << 21:
        key, reach = (padded[:n] << np.uint64(42)) | (padded[1:-1] << np.uint64(21)) | padded[2:], 3
    else:
        key, reach = padded[:n], 1
    order, slot, suffixes = np.arange(n), np.arange(n), np.arange(n)
    rank = np.zeros(n + 1, np.uint64)
    while len(suffixes):
        by = np.argsort(key)
        suffixes, key = suffixes[by], key[by]
        order[slot] = suffixes
        new = np.concatenate([[True], key[1:] != key[:-1], [True]])
        first = np.maximum.accumulate(np.where(new[:-1], np.arange(len(by)), 0))
        rank[suffixes] = slot[first] + 1
        tied = ~(new[:-1] & new[1:])
        suffixes, slot = suffixes[tied], slot[tied]
        key = (rank[suffixes] << np.uint64(32)) | rank[np.minimum(suffixes + reach, n)]
        reach *= 2
    return order


class Index:
    """FM-index of a shard's texts; symbol 0 closes every text, words follow from 1."""

    def __init__(self, found: W.Words):
        texts = len(found.at) - 1
        self.vocabulary, ids = np.unique(found.hash, return_inverse=True)
        closing = found.at[1:] + np.arange(texts)
        n = len(ids) + texts
        word = np.ones(n, bool)
        word[closing] = False
        symbols = np.zeros(n, np.int64)
        symbols[word] = ids + 1
        self.starts = np.concatenate([[0], closing[:-1] + 1]) if texts else closing
        # Closing symbols are distinct while sorting, so no comparison leaves a text.
        unique = symbols + texts - 1
        unique[closing] = np.arange(texts)
        order = suffix_array(unique)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(
            symbols, minlength=len(self.vocabulary) + 2))])
        sampled = order % SAMPLING == 0
        first = np.zeros(n, bool)
        first[self.starts] = True
        sampled |= first[order]
        self.sampled, self.samples = np.concatenate([[0], np.cumsum(sampled)]), order[sampled]
        left = symbols[order - 1]
        self.levels = []
        for bit in reversed(range(int(len(self.vocabulary)).bit_length())):
            one = (left >> bit & 1).astype(bool)
            ones = np.zeros(n + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.levels.append((bit, ones, n - int(ones[-1])))
            left = np.concatenate([left[~one], left[one]])

    def rank(self, symbol: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """How often each symbol occurs in the transform before each of the rows."""
        at = [np.zeros(len(symbol), np.int64), *rows]
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = [np.where(one, zeros + ones[i], i - ones[i]) for i in at]
        return [i - at[0] for i in at[1:]]

    def symbol(self, rows: np.ndarray) -> np.ndarray:
        """The transform's symbols at the rows."""
        out, at = np.zeros(len(rows), np.int64), rows
        for bit, ones, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            out |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones[at], at - ones[at])
        return out

    def search(self, query: Query) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of rows whose suffixes begin with each run of the query."""
        ids = np.searchsorted(self.vocabulary, query.words)
        ids = np.minimum(ids, max(len(self.vocabulary) - 1, 0))
        known = (self.vocabulary[ids] == query.words if len(self.vocabulary)
                 else np.zeros(len(ids), bool))
        low, high = np.zeros(len(query.start), np.int64), np.zeros(len(query.start), np.int64)
        live = np.arange(len(query.start))
        high[:] = self.before[-1]
        for step in range(int(query.length.max(initial=0))):
            live = live[query.length[live] > step]
            at = query.start[live] + query.length[live] - 1 - step
            high[live[~known[at]]] = low[live[~known[at]]]
            live, at = live[known[at]], at[known[at]]
            symbol = ids[at] + 1
            a, b = self.rank(symbol, low[live], high[live])
            low[live], high[live] = self.before[symbol] + a, self.before[symbol] + b
            live = live[a < b]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the shard of the suffixes at the rows."""
        out, steps = np.zeros(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            here = self.sampled[rows + 1] > self.sampled[rows]
            out[left[here]] = self.samples[self.sampled[rows[here]]] + steps
            left, rows = left[~here], rows[~here]
            symbol = self.symbol(rows)
            rows = self.before[symbol] + self.rank(symbol, rows)[0]
            steps += 1
        return out


class Query(NamedTuple):
    """Distinct runs (start, length) in ``words``; ``owner[at[i]:at[i + 1]]`` are the
    items, by place in ``items``, that hold run i."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    at: np.ndarray
    owner: np.ndarray
    items: list[str]


def make_query(items: list[str], word_lists: list[np.ndarray], window: int) -> Query:
    words = np.concatenate([np.zeros(0, np.uint64), *word_lists])
    sizes = np.array([len(w) for w in word_lists], np.int64)
    runs = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    owner = np.repeat(np.arange(len(items)), runs)
    inside = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    start = np.repeat(np.cumsum(sizes) - sizes, runs) + inside
    length = np.minimum(sizes, window)[owner]
    code = length.astype(np.uint64)
    for i in range(window):
        here = i < length
        code[here] = W.mix(code[here] * np.uint64(31) + words[start[here] + i])
    _, first, run = np.unique(code, return_index=True, return_inverse=True)
    by = np.lexsort((owner, run))
    return Query(words, start[first], length[first],
                 np.searchsorted(run[by], np.arange(len(first) + 1)), owner[by], items)


def blocks(benchmark: DataFrame, window: int) -> Iterator[Query]:
    """The benchmark's runs in blocks of at most ``BLOCK_WORDS`` words, or one longer item."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in W.slices(batch.column(1)):
                found = W.words(t, W.ALNUM, W.LOWER)
                lists = np.split(found.hash.view(np.int64), found.at[1:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[t.first:t.last], pa.array(lists, pa.list_(pa.int64()))],
                    ["item", "words"])

    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                            "text").mapInArrow(hashed, "item string, words array<long>")
    items, lists, size = [], [], 0
    for item, words in rows.toLocalIterator():
        if lists and size + len(words) > BLOCK_WORDS:
            yield make_query(items, lists, window)
            items, lists, size = [], [], 0
        items.append(item)
        lists.append(np.array(words, np.int64).view(np.uint64))
        size += len(words)
    yield make_query(items, lists, window)


def search_shard(texts: W.Texts, query: Query) -> tuple[np.ndarray, list, list]:
    """Per text: its number of words, merged spans of word positions, and items found."""
    found = W.words(texts, W.ALNUM, W.LOWER)
    index = Index(found)
    low, high = index.search(query)
    times = high - low
    run = np.repeat(np.arange(len(low)), times)
    rows = low[run] + np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
    start = index.locate(rows)
    edge = np.bincount(start, minlength=index.before[-1] + 1)
    edge -= np.bincount(start + query.length[run], minlength=len(edge))
    covered = np.concatenate([[False], np.cumsum(edge) > 0]).astype(np.int8)
    begin, end = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)
    n = len(texts.at) - 1
    spans: list = [[] for _ in range(n)]
    for t, b, e in zip(np.searchsorted(index.starts, begin, "right") - 1, begin, end):
        spans[t].append({"start": b - index.starts[t], "end": e - index.starts[t]})
    text_of = np.searchsorted(index.starts, start, "right") - 1
    pairs = np.unique(np.column_stack([text_of, run]), axis=0)
    items: list = [set() for _ in range(n)]
    for t, r in pairs:
        items[t].update(query.items[o] for o in query.owner[query.at[r]:query.at[r + 1]])
    return np.diff(found.at), spans, [sorted(i) for i in items]


SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
ADDED = {"n_words": "long", "spans": "array<struct<start:long,end:long>>", "items": "array<string>"}


def find_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (text, ...) with ``n_words``, ``spans`` of word positions covered by
    benchmark runs, and the ``items`` (item ids as text) they come from.

    A run is ``window`` words of an item, or all of a shorter one. Null texts have no
    words. Columns of the added names are replaced. Spans of several blocks may overlap.
    """
    kept = [c for c in docs.columns if c.lower() not in ADDED]
    out = docs.select(*kept, F.lit(0).cast("long").alias("n_words"),
                      *[F.array().cast(ADDED[c]).alias(c) for c in ("spans", "items")])
    place = len(kept)

    def one_pass(rows: DataFrame, query: Query) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for t in W.slices(batch.column("text"), SHARD_BYTES):
                    part = batch.slice(t.first, t.last - t.first)
                    count, spans, items = search_shard(t, query)
                    spans = [a + b for a, b in zip(part.column(place + 1).to_pylist(), spans)]
                    items = [a + b for a, b in zip(part.column(place + 2).to_pylist(), items)]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns[:place], pa.array(count), pa.array(spans, SPAN),
                         pa.array(items, pa.list_(pa.string()))], part.schema.names)
        return rows.mapInArrow(search, rows.schema)

    for i, query in enumerate(blocks(benchmark, window)):
        out = one_pass(staged(out, "overlap") if i else out, query)
    return out.withColumn("items", F.array_sort(F.array_distinct("items")))


def covered_words(spans: str = "spans") -> Column:
    """Words inside any span; spans may overlap."""
    state = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.array_sort(spans), state, lambda a, s: F.struct(
        F.greatest(a["upto"], s["end"]).alias("upto"),
        (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("n")),
        lambda a: a["n"])


def contaminated(percent: int = 5) -> Column:
    """Whether runs cover at least ``percent`` of the words, and any at all."""
    hit = covered_words()
    return (hit > 0) & (100 * hit >= percent * F.col("n_words"))


def document_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document covered by benchmark passages."""
    found = find_overlap(read(spark, tables_dir, "documents", "doc_id", "text"),
                         read(spark, tables_dir, "benchmark", "item_id", "text"))
    found = found.select("doc_id", "n_words", covered_words().alias("n_hit"), "items",
                         contaminated().alias("contaminated"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
