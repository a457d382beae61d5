"""Near-duplicate documents: circulant MinHash, banding and exact verification.

A text is its set of five-word runs. One permutation scatters their hashes; a second
one, shifted by one place per coordinate, gives all coordinates of the signature.
Texts with equal sets are one node from then on. Nodes that agree in a band of three
coordinates share a bucket.

Buckets are not expanded into pairs. In each of a few rounds every bucket names one
pivot, and every node is compared with its likeliest pivot of another component;
confirmed links merge components. In a large group of near copies almost all nodes
are connected that way. What still lies apart in a bucket meets there, but a pair
only becomes a row if two sketches allow it: one of the signatures, and one of parities,
whose differing bits never outnumber the differing runs. Links are confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import words as W
from tremor.llm.components import components
from tremor.llm.tables import read, staged, text_or_empty

SHINGLE = 5
#: Bands of three coordinates; two sets with similarity 0.75 share none in 1 of 90,000 cases.
BANDS, ROWS = 21, 3
COORDINATES = 64
#: Sketches hold 4 bits of every coordinate. Pairs differing in more coordinates than
#: this are ruled out; with similarity 0.75, 16 are expected and more than 34 occur in
#: fewer than 1 in 10 million cases, far below what the bands lose.
MOST_DIFFERENT = 34
PIVOT_ROUNDS = 3
#: 64-bit numbers of a parity sketch.
PARITIES = 8
#: Nodes of a bucket, on average, that are compared at a time.
BLOCK = 256


def shingles(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of five-word runs, sorted in each text, and each text's first.
    A text of fewer words is one run."""
    found = W.words(texts, W.PLAIN, W.LOWER)
    n = np.diff(found.at)
    runs = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(at[-1]) + np.repeat(found.at[:-1] - at[:-1], runs)
    last = np.repeat(found.at[1:], runs)
    padded = np.concatenate([found.hash, np.zeros(SHINGLE, np.uint64)])
    code = np.zeros(len(first), np.uint64)
    for i in range(SHINGLE):
        word = np.where(first + i < last, padded[first + i], np.uint64(0))
        code = W.mix(code * np.uint64(3) + word)
    sets = []
    for a, b in zip(at[:-1], at[1:]):
        part = np.sort(code[a:b])
        sets.append(part[np.concatenate([[True], part[1:] != part[:-1]])] if b > a else part)
    return (np.concatenate(sets) if sets else code,
            np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64))


def signatures(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of ``COORDINATES`` minima per non-empty set."""
    starts = at[:-1][np.diff(at) > 0]
    scattered = (W.mix(codes ^ np.uint64(0x51ED27)) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), COORDINATES), np.uint32)
    for k in range(COORDINATES if len(starts) else 0):
        shifted = scattered + np.uint32(k)
        shifted ^= shifted >> np.uint32(16)
        shifted *= np.uint32(0x7FEB352D)
        shifted ^= shifted >> np.uint32(15)
        shifted *= np.uint32(0x846CA68B)
        shifted ^= shifted >> np.uint32(16)
        out[:, k] = np.minimum.reduceat(shifted, starts)
    return out


def parities(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of ``PARITIES`` numbers per non-empty set: every code flips one bit."""
    starts = at[:-1][np.diff(at) > 0]
    place = codes >> np.uint64(32)
    bit = np.uint64(1) << (place & np.uint64(63))
    group = (place >> np.uint64(6)) % np.uint64(PARITIES)
    out = np.zeros((len(starts), PARITIES), np.uint64)
    for k in range(PARITIES if len(starts) else 0):
        out[:, k] = np.bitwise_xor.reduceat(np.where(group == k, bit, np.uint64(0)), starts)
    return out


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in W.slices(batch.column(0)):
            codes, at = shingles(t)
            full = np.diff(at) > 0
            total = np.concatenate([[0], np.cumsum(W.mix(codes))]).astype(np.uint64)
            node = W.mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64))
            rows = signatures(codes, at).astype(np.uint64)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for b in range(BANDS):
                key = np.full(len(rows), b, np.uint64)
                for k in range(b * ROWS, b * ROWS + ROWS):
                    key = W.mix((key << np.uint64(7)) + rows[:, k])
                bands[full, b] = key
            sketch = np.zeros((len(full), COORDINATES // 16), np.uint64)
            for k in range(COORDINATES):
                sketch[full, k // 16] |= (rows[:, k] & np.uint64(15)) << np.uint64(4 * (k % 16))
            parity = np.zeros((len(full), PARITIES), np.uint64)
            parity[full] = parities(codes, at)
            as_lists = lambda x: pa.FixedSizeListArray.from_arrays(
                pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*batch.slice(t.first, len(full)).columns[1:], pa.array(np.diff(at)),
                 pa.array(node.view(np.int64), mask=~full), as_lists(bands), as_lists(sketch),
                 as_lists(parity)],
                [*batch.schema.names[1:], "n_shingles", "node", "bands", "sketch", "parity"])


def different(a: Column, b: Column) -> Column:
    """Coordinates in which two sketches differ."""
    count = F.lit(0)
    for i in range(COORDINATES // 16):
        x = F.get(a, i).bitwiseXOR(F.get(b, i))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        count = count + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return count


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap in at least ``percent`` of their union.
    The set of b travels to a, so a node of many pairs should be their b."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= percent * (len(both) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("codes").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("codes").alias("y"))
    return (pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y")
            .mapInArrow(check, "a long, b long"))


def merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the components that the links join made one."""
    ends = members.select("node", "root").distinct()
    a = ends.select(F.col("node").alias("a"), F.col("root").alias("_ra"))
    b = ends.select(F.col("node").alias("b"), F.col("root").alias("_rb"))
    roots = components(links.join(a, "a").join(b, "b").select(
        F.col("_ra").alias("a"), F.col("_rb").alias("b")))
    moved = roots.select(F.col("node").alias("root"), F.col("root").alias("_new"))
    return staged(members.join(moved, "root", "left")
                  .select("key", "node", "sketch", F.coalesce("_new", "root").alias("root")),
                  "members")


def pivot_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Each node with the likeliest pivot, of all its buckets, in another component."""
    chosen = members.groupBy("key").agg(F.min_by(
        F.struct("node", "root", "sketch"), F.xxhash64(F.lit(turn), "node")).alias("_p"))
    return (members.join(chosen, "key").filter(F.col("root") != F.col("_p.root"))
            .select("node", F.struct(different(F.col("sketch"), F.col("_p.sketch")).alias("d"),
                                     F.col("_p.node").alias("b")).alias("_c"))
            .filter(F.col("_c.d") <= MOST_DIFFERENT)
            .groupBy(F.col("node").alias("a")).agg(F.min("_c").alias("_c")).select("a", "_c.b"))


def allowed(a: pa.StructArray, b: pa.StructArray, percent: int) -> np.ndarray:
    """Which pairs of two blocks lie in different components and pass both sketches.
    Two nodes outside the main component meet twice; one of the meetings counts."""
    size = lambda block: block.field("n_shingles").to_numpy()
    bits = lambda block: (block.field("bits").flatten().to_numpy().view(np.uint64)
                          .reshape(len(block), -1).T)
    nibbles, lowest = COORDINATES // 16, np.uint64(0x1111111111111111)
    unlike = np.zeros((len(a), len(b)), np.int64)
    flipped = np.zeros((len(a), len(b)), np.int64)
    for i, (x, y) in enumerate(zip(bits(a), bits(b))):
        x = x[:, None] ^ y
        if i < nibbles:
            x |= x >> np.uint64(1)
            x |= x >> np.uint64(2)
            unlike += np.bitwise_count(x & lowest)
        else:
            flipped += np.bitwise_count(x)
    once = (b.field("inner").to_numpy(zero_copy_only=False)
            | (a.field("node").to_numpy()[:, None] < b.field("node").to_numpy()))
    return (once & (a.field("root").to_numpy()[:, None] != b.field("root").to_numpy())
            & (unlike <= MOST_DIFFERENT)
            & ((100 + percent) * flipped <= (100 - percent) * (size(a)[:, None] + size(b))))


def remaining_pairs(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket in different components that both sketches allow. Nodes
    outside each bucket's main component meet all nodes, block by block, so that a
    large bucket is spread over many tasks. A pair counts in its first common bucket;
    its b is the node outside the main component."""
    sizes = members.groupBy("key", "root").count()
    main = sizes.groupBy("key").agg(
        F.max_by("root", F.struct("count", "root")).alias("_main"),
        F.ceil(F.sum("count") / BLOCK).alias("_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK).alias("_outer")).filter("_outer > 0")
    item = F.struct("node", "root", "n_shingles", F.concat("sketch", "parity").alias("bits"),
                    "bands", (F.col("root") == F.col("_main")).alias("inner"))
    split = (members.join(main, "key").join(nodes.select("node", "n_shingles", "parity", "bands"), "node")
             .withColumn("_item", item))
    part = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks))
    every = split.groupBy("key", part("_blocks").alias("_block")).agg(
        F.collect_list("_item").alias("b"))
    outer = (split.filter("root <> _main").groupBy("key", "_blocks", part("_outer").alias("_part"))
             .agg(F.collect_list("_item").alias("a"))
             .select("key", "a", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for key, x, y in zip(*batch.columns):
                i, j = np.nonzero(allowed(x.values, y.values, percent))
                x_keys, y_keys = (v.values.field("bands").flatten().to_numpy().reshape(-1, BANDS)[at]
                                  for v, at in ((x, i), (y, j)))
                first = np.argmax(x_keys == y_keys, axis=1)
                here = x_keys[np.arange(len(i)), first] == key.as_py()
                i, j = i[here], j[here]
                found.append(np.stack([y.values.field("node").to_numpy()[j],
                                       x.values.field("node").to_numpy()[i]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ends) for ends in np.concatenate(found, axis=1)], ["a", "b"])

    return (outer.join(every, ["key", "_block"]).select("key", "a", "b")
            .mapInArrow(compare, "a long, b long").distinct())


def linked(docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Members of shared buckets with the root of their component."""
    held = nodes.select("node", "sketch", F.explode("bands").alias("key"))
    shared = held.groupBy("key").count().filter("count > 1").select("key")
    members = staged(held.join(shared, "key").select(
        "key", "node", "sketch", F.col("node").alias("root")), "members")
    wanted = (members.select("node").distinct().join(nodes, "node")
              .select("node", "first.none", F.coalesce("first.doc_id", F.lit(0)).alias("id"),
                      "first.text_hash"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in W.slices(batch.column(1)):
                codes, at = shingles(t)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[t.first:t.last],
                     pa.array([codes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])])],
                    ["node", "codes"])

    text = text_or_empty()
    texts = docs.select(text.alias("text"), F.col("doc_id").isNull().alias("none"),
                        F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(text).alias("text_hash"))
    sets = (texts.join(wanted, ["none", "id", "text_hash"]).select("node", "text")
            .mapInArrow(encode, "node long, codes binary").dropDuplicates(["node"])
            .persist(StorageLevel.DISK_ONLY))
    try:
        for turn in range(PIVOT_ROUNDS):
            members = merged(members, confirmed(pivot_pairs(members, turn), sets, percent))
        return merged(members, confirmed(remaining_pairs(members, nodes, percent), sets, percent))
    finally:
        sets.unpersist()


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, ``text_hash``, ``n_shingles``, ``component_id`` and ``keeper`` per row of
    ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of at least
    ``percent`` similarity. ``keeper`` marks one document per component; rows equal in
    id and text share the mark. Texts without words are linked with nothing.

    Nodes and their sets stay on the executors' disks, dealt out by node, while groups
    are sought: comparisons then move the sets of pairs only.
    """
    text = text_or_empty()
    rows = staged(docs.select(text.alias("text"), "doc_id", F.xxhash64(text).alias("text_hash"))
                  .mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, node long,"
                                        " bands array<long>, sketch array<long>, parity array<long>"), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash"))
    nodes = rows.filter("node is not null").groupBy("node").agg(
        first.alias("first"), F.any_value("bands").alias("bands"),
        F.any_value("sketch").alias("sketch"), F.any_value("parity").alias("parity"),
        F.any_value("n_shingles").alias("n_shingles")).persist(StorageLevel.DISK_ONLY)
    try:
        members = linked(docs, nodes, percent)
    finally:
        nodes.unpersist()

    roots = members.select("node", F.col("root").alias("_root")).distinct()
    parts = nodes.select("node", "first").join(roots, "node", "left").withColumn(
        "_root", F.coalesce("_root", "node"))
    heads = parts.groupBy("_root").agg(F.min("first").alias("head"))
    named = parts.join(heads, "_root").select("node", "head")
    own = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    return rows.join(named, "node", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.coalesce("head.doc_id", "doc_id").alias("component_id"),
        (F.col("head").isNull() | (F.col("head") == own)).alias("keeper"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    found = near_copies(read(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
