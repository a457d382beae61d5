"""Merkle manifest of a document table: one hash that changes with any document.

The documents of a language form a tree in which up to eight neighbours are hashed
together, level by level; the languages' top hashes form one more tree, whose top is the
root. Every document gets a proof, the sibling hashes on its way to the root, so that a
single document can be checked without the others.

Leaves are dealt out in blocks of 8^4 neighbours. A first pass hashes each block to one
node, until one node is left in each tree. Then each block meets the siblings above it, and
finishes its inner levels, the proofs and the check in one task.
"""

from __future__ import annotations

import hashlib
from string import ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.tables import read, staged

FAN = 8
#: Levels that one block spans: 4,096 neighbours.
DEPTH = 4
DIGITS = 64
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
WAYS = "tree string, pos long, top string, slots array<int>, others array<string>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str], size: int, depth: int) -> list[list[str]]:
    """The nodes of a block and of the levels above it, in a tree of ``size`` nodes."""
    out = [nodes]
    while size > 1 and len(out) <= depth:
        low, size = out[-1], -(-size // FAN)
        out.append([digest("".join(low[i:i + FAN])) for i in range(0, len(low), FAN)])
    return out


def route(block: list[list[str]], at: int) -> tuple[list[int], list[str]]:
    """Per level, the place of node ``at`` or its parent in its run, and the joined others."""
    slots, others = [], []
    for low in block[:-1]:
        slot, run = at % FAN, low[at - at % FAN:at - at % FAN + FAN]
        slots.append(slot)
        others.append("".join(run[:slot] + run[slot + 1:]))
        at //= FAN
    return slots, others


def folded(node: str, slots: list[int], others: list[str]) -> str:
    """The root that follows from one node and the siblings on its way."""
    for slot, rest in zip(slots, others):
        node = digest(rest[:DIGITS * slot] + node + rest[DIGITS * slot:])
    return node


def leaf(fields: dict[str, Column]) -> Column:
    """Hash of a row: per field ``-`` if null, else its length in bytes, a colon, its text."""
    texts = [c.cast("string") for c in fields.values()]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
             for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``pos``, their place within ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted in ranges, so no task holds a whole tree; sizes of the ranges then give
    each its first place.
    """
    part, one = F.shiftright("_at", 33).alias("_part"), F.count(F.lit(1)).alias("_n")
    ranged = rows.repartitionByRange("tree", order).sortWithinPartitions("tree", order, "node")
    placed = staged(ranged.withColumn("_at", F.monotonically_increasing_id()), "manifest-order")
    pieces = placed.groupBy("tree", part).agg(F.min("_at").alias("_first"), one)
    whole = Window.partitionBy("tree")
    before = F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")
    pieces = pieces.select("tree", "_part", (before - F.col("_first")).alias("_shift"),
                           F.sum("_n").over(whole).alias("size"))
    return (placed.select("*", part).join(pieces, ["tree", "_part"])
            .withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def block(depth: int) -> Column:
    return F.floor(F.col("pos") / FAN ** depth).alias("block")


def reduced(nodes: DataFrame, depth: int) -> DataFrame:
    """One node per block, numbered in the same order."""

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        top = levels(rows.sort_values("pos").node.tolist(), size, depth)[-1]
        return pd.DataFrame({"tree": key[0], "pos": key[1], "size": -(-size // FAN ** depth),
                             "node": top})

    return staged(nodes.select("tree", "pos", "size", "node").groupBy("tree", block(depth))
                  .applyInPandas(reduce, "tree string, pos long, size long, node string"),
                  "manifest-nodes")


def towers(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes above ``leaves`` after one block each, two, and so on to one per tree."""
    out, size = [reduced(leaves, depth)], leaves.agg(F.max("size")).first()[0] or 1
    while (size := -(-size // FAN ** depth)) > 1:
        out.append(reduced(out[-1], depth))
    return out


def paths(nodes: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    """The way of each node to the root (tree, pos, top, slots, others), from that of its block."""

    def extend(rows: pd.DataFrame, up: pd.DataFrame) -> pd.DataFrame:
        rows, up = rows.sort_values("pos"), up.iloc[0]
        inner = levels(rows.node.tolist(), int(rows["size"].iloc[0]), depth)
        ways = [route(inner, i) for i in range(len(rows))]
        return pd.DataFrame({"tree": rows.tree, "pos": rows.pos, "top": up.top,
                             "slots": [[*s, *up.slots] for s, _ in ways],
                             "others": [[*o, *up.others] for _, o in ways]})

    return (nodes.select("tree", "pos", "size", "node").groupBy("tree", block(depth))
            .cogroup(above.groupBy("tree", "pos")).applyInPandas(extend, WAYS))


def descend(upper: list[DataFrame], above: DataFrame, depth: int) -> DataFrame:
    """Ways to the root of the blocks of leaves, from those of the tops of their trees."""
    for nodes in reversed(upper[:-1]):
        above = paths(nodes, above, depth)
    return above


def proofs(leaves: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Proofs of ``leaves`` (doc_id, tree, node, found).

    ``node`` is the recorded hash of a document and ``found`` the one to check. Returns
    doc_id, leaf, subroot, root, proof_sha256 (hash of the joined siblings), folded_root
    (what follows from ``found`` and the siblings) and verified. Documents with the same id
    are ordered by their hashes.
    """
    leaves = numbered(leaves, "doc_id")
    trees = towers(leaves, depth)
    tops = numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"),
                    "name")
    crown = towers(tops, depth)
    first = crown[-1].first()
    root = first.node if first else ""
    start = crown[-1].select("tree", "pos", F.lit("").alias("top"),
                             F.array().cast("array<int>").alias("slots"),
                             F.array().cast("array<string>").alias("others"))
    ways = paths(tops, descend(crown, start, depth), depth).drop("tree", "top")
    ways = ways.join(tops.select("pos", "name", "node"), "pos").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"),
        F.col("node").alias("top"), "slots", "others")

    def prove(rows: pd.DataFrame, up: pd.DataFrame) -> pd.DataFrame:
        rows, up = rows.sort_values("pos"), up.iloc[0]
        inner = levels(rows.node.tolist(), int(rows["size"].iloc[0]), depth)
        rest, slots, others = "".join(up.others), list(up.slots), list(up.others)
        proof, found = [], []
        for i, node in enumerate(rows.found):
            s, o = route(inner, i)
            proof.append(digest("".join(o) + rest))
            found.append(folded(node, s + slots, o + others))
        return pd.DataFrame({"id": rows.id, "leaf": rows.node, "subroot": up.top, "root": root,
                             "proof_sha256": proof, "folded_root": found,
                             "verified": [f == root for f in found]})

    ids = F.col("doc_id").cast("string").alias("id")
    proved = (leaves.select("tree", "pos", "size", "node", "found", ids).groupBy("tree", block(depth))
              .cogroup(descend(trees, ways, depth).groupBy("tree", "pos")).applyInPandas(
        prove, "id string, leaf string, subroot string, root string, proof_sha256 string, "
               "folded_root string, verified boolean"))
    return proved.select(F.col("id").cast("long").alias("doc_id"), *proved.columns[1:])


def document_proofs(spark: SparkSession, tables_dir: str, depth: int = DEPTH) -> DataFrame:
    """Proofs of all documents, checked against a copy in which every third one, by the hash
    of its id, has lost its capital letters. A missing id marks no change."""
    docs = read(spark, tables_dir, "documents", *FIELDS)
    kept = {name: F.col(name) for name in FIELDS}
    lower = F.translate("text", ascii_uppercase, ascii_uppercase.lower())
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    # A language's name never equals the empty name of the missing one.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), leaf(kept).alias("node"),
                         F.when(changed, leaf(kept | {"text": lower})).alias("found"))
    leaves = leaves.withColumn("found", F.coalesce("found", "node"))
    return proofs(staged(leaves, "manifest-leaves"), depth)
