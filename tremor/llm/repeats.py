"""Long passages that occur more than once, removed with families of sorted fingerprints.

Texts are bytes; a passage of ``LENGTH`` bytes is repeated if it also starts anywhere
else. Two filters keep the work near the repeated part of the corpus. First, every
passage names its smallest 40-byte gram; passages whose gram occurs once cannot repeat.
Second, only the remaining starts get a 64-bit fingerprint of their whole passage.

A task first compares the starts of its own texts and passes on each distinct
fingerprint once. Every range of fingerprints then keeps a logarithmic family of sorted
levels: a new batch is looked up in the existing levels, then levels of similar size are
merged. A level holds a fingerprint once, with the place where it was first met, so the
memory of a range depends on its distinct passages and not on how often they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import words as W
from tremor.llm.tables import read, staged, text_or_empty

LENGTH = 200
GRAM = 40
#: Starts that one range of fingerprints holds on average.
RANGE_STARTS = 4_000_000
#: Starts that a task compares among its own texts at a time.
TASK_STARTS = 1_000_000
#: Passes over the texts; each handles its share of the fingerprints, so that only this
#: share is on the disks at a time.
PASSES = 2
SENT = "part long, codes binary, known binary, ids binary, counts binary, steps binary"
PLACES = "bucket long, ids binary, counts binary, steps binary"


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:])


def grams(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest gram of the passage at every start, and the grams of the text that
    are smallest somewhere, once per place."""
    at, width = np.arange(len(text) - GRAM + 1), LENGTH - GRAM + 1
    codes = W.hashes(text, at, at + GRAM)
    smallest = sliding(codes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    highest = sliding(np.concatenate([edge, smallest, edge]), width, np.maximum)
    return smallest, codes[codes == highest]


class Starts(NamedTuple):
    """Fingerprint, text and place of passages; ``known``: already reported as repeated."""

    codes: np.ndarray
    ids: np.ndarray
    at: np.ndarray
    known: np.ndarray

    def take(self, rows: np.ndarray) -> Starts:
        return Starts(*(column[rows] for column in self))

    @staticmethod
    def joined(parts: list[Starts]) -> Starts:
        return Starts(*map(np.concatenate, zip(*parts)))


class Family:
    """Sorted levels of geometrically growing size over one range of fingerprints."""

    def __init__(self) -> None:
        self.levels: list[Starts] = []

    def add(self, batch: Starts) -> list[tuple[np.ndarray, np.ndarray]]:
        """Text and place of all starts that the new batch shows to be repeated."""
        if not len(batch.codes):
            return []
        batch = batch.take(np.argsort(batch.codes, kind="stable"))
        codes, first, times = np.unique(batch.codes, return_index=True, return_counts=True)
        repeated = (times > 1) | np.logical_or.reduceat(batch.known, first)
        fresh, found = np.ones(len(codes), bool), []
        for level in self.levels:
            place = np.minimum(np.searchsorted(level.codes, codes), len(level.codes) - 1)
            same = level.codes[place] == codes
            repeated |= same
            fresh &= ~same
            place = place[same]
            place = place[~level.known[place]]
            found.append((level.ids[place], level.at[place]))
            level.known[place] = True
        now = np.repeat(repeated, times) & ~batch.known
        found.append((batch.ids[now], batch.at[now]))
        new = batch.take(first[fresh])._replace(known=repeated[fresh])
        while self.levels and len(self.levels[-1].codes) <= 2 * len(new.codes):
            new = Starts.joined([self.levels.pop(), new])
            new = new.take(np.argsort(new.codes, kind="stable"))
        if len(new.codes):
            self.levels.append(new)
        return found


def each_text(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray]]:
    for t in W.slices(batch.column(column)):
        for i, (a, b) in enumerate(zip(t.at[:-1], t.at[1:])):
            yield t.first + i, t.data[a:b]


def passage_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams of each text and their number of places; a task lists equal texts once."""
    seen = set()
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, text in each_text(batch, 1):
            if len(text) >= LENGTH and ids[row] not in seen:
                seen.add(ids[row])
                codes, times = np.unique(grams(text)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), ids[row])), pa.array(codes.view(np.int64)),
                     pa.array(times)], ["id", "gram", "n"])


def packed(ids: np.ndarray, at: np.ndarray) -> list[bytes]:
    """Texts, their numbers of places, and the steps from place to place. The steps'
    high bytes, nearly all zero, stand together so that they compress."""
    first = np.flatnonzero(np.concatenate([np.ones(len(ids[:1]), bool), ids[1:] != ids[:-1]]))
    steps = np.diff(at.astype(np.int32), prepend=np.int32(0))
    return [ids[first].tobytes(), np.diff(first, append=len(ids)).astype(np.int32).tobytes(),
            steps.view(np.uint8).reshape(-1, 4).T.tobytes()]


def unpacked(ids: bytes, counts: bytes, steps: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps = np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view(np.int32)
    return (np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int32)),
            np.cumsum(steps.ravel(), dtype=np.int32))


def reduced(codes: np.ndarray, ids: np.ndarray, at: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Rows of ``SENT`` for the starts of some texts: every distinct fingerprint once, with
    its place if it is single here. Starts repeated here are sent as places alone, in
    a range chosen by text, so that copies of one passage do not meet in one range."""
    order = np.argsort(codes, kind="stable")
    new = np.ones(len(codes) + 1, bool)
    new[1:-1] = codes[order[1:]] != codes[order[:-1]]
    single = np.zeros(len(codes), bool)
    single[order[new[:-1] & new[1:]]] = True
    known = codes[order[new[:-1] & ~new[1:]]]
    part = lambda values: (values % np.uint64(ranges)).astype(np.int64)
    groups = []
    for rows, of in ((np.flatnonzero(single), codes), (np.flatnonzero(~single), ids.view(np.uint64))):
        parts = part(of[rows])
        by = np.argsort(parts, kind="stable")
        groups.append((rows[by], np.searchsorted(parts[by], np.arange(ranges + 1))))
    known = known[np.argsort(part(known), kind="stable")]
    edges = np.searchsorted(part(known), np.arange(ranges + 1))
    out = []
    for k in range(ranges):
        one, places = (rows[cut[k]:cut[k + 1]] for rows, cut in groups)
        answered = known[edges[k]:edges[k + 1]]
        if len(one) or len(answered):
            out.append([k, codes[one].tobytes(), answered.tobytes(), *packed(ids[one], at[one])])
        if len(places):
            out.append([k, b"", b"", *packed(ids[places], at[places])])
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.binary() if i else pa.int64()) for i, column in enumerate(zip(*out))],
        ["part", "codes", "known", "ids", "counts", "steps"])


def by_text(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """(id, starts): the places of each text as packed 32-bit integers."""
    ids, at = map(np.concatenate, zip(*found))
    order = np.argsort(ids, kind="stable")
    texts, first = np.unique(ids[order], return_index=True)
    ends = np.append(first, len(ids)).astype(np.int32) * np.int32(4)
    starts = pa.Array.from_buffers(pa.binary(), len(texts), [
        None, pa.py_buffer(ends.tobytes()), pa.py_buffer(at[order].astype(np.uint32).tobytes())])
    return pa.RecordBatch.from_arrays([pa.array(texts), starts], ["id", "starts"])


def by_bucket(found: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.RecordBatch:
    """Rows of ``PLACES``: the places of many texts in one row per bucket of texts."""
    ids, at = map(np.concatenate, zip(*found))
    bucket = (ids.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((ids, bucket))
    used, first = np.unique(bucket[order], return_index=True)
    rows = [packed(ids[part], at[part]) for part in np.split(order, first[1:])] if len(ids) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(used), *(pa.array([r[i] for r in rows], pa.binary()) for i in range(3))],
        ["bucket", "ids", "counts", "steps"])


def gather(table: pa.Table) -> pa.Table:
    """One row per text of a bucket, from its rows of ``PLACES``."""
    return pa.Table.from_batches([by_text([
        unpacked(*(v.as_buffer() for v in row))
        for row in zip(*(table.column(n) for n in ("ids", "counts", "steps")))])])


def scan(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Repeated starts of one range as rows of ``PLACES``, from its rows of ``SENT`` read
    one after another."""
    family, waiting, size, found, ready = Family(), [], 0, [], 0
    for batch in batches:
        for row in zip(*(batch.column(n) for n in ("codes", "known", "ids", "counts", "steps"))):
            codes, known = (np.frombuffer(v.as_buffer(), np.uint64) for v in row[:2])
            ids, at = unpacked(*(v.as_buffer() for v in row[2:]))
            if len(codes) or len(known):
                none = np.zeros(len(known), np.int64)
                waiting.append(Starts(np.concatenate([codes, known]), np.concatenate([ids, none]),
                                      np.concatenate([at, none.astype(np.int32)]),
                                      np.arange(len(codes) + len(known)) >= len(codes)))
                size += len(waiting[-1].codes)
            else:
                found.append((ids, at))
                ready += len(ids)
            if size >= RANGE_STARTS // 16:
                new = family.add(Starts.joined(waiting))
                found, ready = found + new, ready + sum(len(ids) for ids, _ in new)
                waiting, size = [], 0
            if ready >= TASK_STARTS:
                yield by_bucket(found, buckets)
                found, ready = [], 0
    if waiting:
        found += family.add(Starts.joined(waiting))
    if found:
        yield by_bucket(found, buckets)


def repeated_starts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, starts): places where a passage starts that also starts elsewhere, as packed
    32-bit integers, one row per text. ``texts`` (id, text) holds every text of
    ``rows`` once."""
    found = staged(rows.select("id", "text").mapInArrow(
        passage_grams, "id long, gram long, n long"), "grams")
    common = found.groupBy("gram").agg(
        F.min("id").alias("_low"), F.max("id").alias("_high"), F.max("n").alias("_n")
    ).filter("_low <> _high or _n > 1").select("gram")
    wanted = staged(found.join(common, "gram").groupBy("id").agg(
        F.collect_set(F.struct("gram", "n")).alias("_grams")).select(
        "id", F.col("_grams.gram").alias("grams"),
        F.aggregate("_grams.n", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")), "common-grams")
    starts = (wanted.agg(F.sum("n")).first()[0] or 0) * (LENGTH - GRAM) // 2
    buckets = int(starts // RANGE_STARTS) + 1
    ranges = int(starts // PASSES // RANGE_STARTS) + 1

    def scanned(turn: int) -> DataFrame:
        def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting, size = [], 0
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for row, text in each_text(batch, 1):
                    listed = batch.column(2)[row].values.to_numpy().view(np.uint64)
                    at = np.flatnonzero(np.isin(grams(text)[0], listed))
                    codes = W.hashes(text, at, at + LENGTH)
                    mine = (codes >> np.uint64(32)) % np.uint64(PASSES) == turn
                    waiting.append((codes[mine], np.full(mine.sum(), ids[row]), at[mine]))
                    size += len(waiting[-1][0])
                    if size >= TASK_STARTS:
                        yield reduced(*map(np.concatenate, zip(*waiting)), ranges)
                        waiting, size = [], 0
            if size:
                yield reduced(*map(np.concatenate, zip(*waiting)), ranges)

        def scan_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from scan(batches, buckets)

        return staged(texts.join(wanted, "id").select("id", "text", "grams")
                      .mapInArrow(fingerprints, SENT)
                      .groupBy("part").applyInArrow(scan_range, PLACES), "repeated-starts")

    places = reduce(DataFrame.unionAll, map(scanned, range(PASSES)))
    return places.groupBy("bucket").applyInArrow(gather, "id long, starts binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` per row of
    ``docs`` (doc_id, text), every byte of a repeated passage removed.

    Equal texts are handled once; each is a repetition of the others, so of texts that
    long nothing stays. Null texts count as empty.
    """
    text = text_or_empty()
    rows = docs.select("doc_id", F.xxhash64(text).alias("id"), text.alias("text"))
    texts = rows.groupBy("id").agg(F.first("text").alias("text"), F.count("id").alias("copies"))
    starts = repeated_starts(rows, texts.select("id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, data in each_text(batch, 1):
                begin = np.frombuffer(batch.column(3)[row].as_py() or b"", np.uint32).astype(np.int64)
                if batch.column(2)[row].as_py() > 1:
                    begin = np.arange(max(len(data) - LENGTH + 1, 0))
                edge = (np.bincount(begin, minlength=len(data) + 1)
                        - np.bincount(begin + LENGTH, minlength=len(data) + 1))
                gone = np.cumsum(edge)[:len(data)] > 0
                out.append((batch.column(0)[row].as_py(), len(data), int(gone.sum()),
                            int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
                            hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], pa.schema(
                [(n, pa.string() if n == names[-1] else pa.int64()) for n in names]))

    result = texts.join(starts, "id", "left").select("id", "text", "copies", "starts").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return rows.select("doc_id", "id").join(result, "id").drop("id")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without its repeated passages."""
    return remove_repeats(read(spark, tables_dir, "documents", "doc_id", "text"))
