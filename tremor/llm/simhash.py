"""SimHash fingerprints of documents and a search for near fingerprints.

Every word is hashed to 64 bits and votes on each of them with its weight: its length
beyond three letters, so that the short words all texts share hardly count. A bit of
the fingerprint is set if more than half the votes set it. Similar texts differ in
few bits.

Fingerprints within a Hamming radius r are found by cutting the 64 bits into r + k
blocks: two such fingerprints agree in at least k blocks, so one table per choice of k
blocks, keyed by their bits, holds every pair that has to be compared. The more
fingerprints there are, the larger k, so that buckets stay small.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.mixture import WORD
from tremor.llm.tables import read, staged, text_or_empty

#: Bits i and i + 32 are counted in the two halves of one number.
HALVES = (1 << 32) | 1
#: Texts beyond 2 ** 27 characters vote in larger units, so that a half never overflows.
UNIT_BITS = 27
#: Bits in which near fingerprints may differ.
RADIUS = 3
#: Members of a bucket that are held in one row.
BLOCK_ROWS = 256


def votes(word: Column, unit: Column) -> list[Column]:
    """32 sums over all words of a text that count the votes for each bit, and the
    sum of all votes, in whole units."""
    weight = F.greatest(F.length(word) - 3, F.lit(0)).cast("long") * 8 + 1
    code, weight = F.xxhash64(word), F.when(word.isNotNull(), F.call_function("div", weight, unit))
    return [*[F.sum(F.shiftrightunsigned(code, i).bitwiseAND(F.lit(HALVES)) * weight).alias(f"_v{i}")
              for i in range(32)], F.sum(weight).alias("_total")]


def majority(total: Column) -> Column:
    """The fingerprint from the sums of ``votes``; 0 where there are no terms."""
    bits = F.lit(0).cast("long")
    for i in range(32):
        low = F.col(f"_v{i}").bitwiseAND(F.lit((1 << 32) - 1))
        high = F.shiftrightunsigned(F.col(f"_v{i}"), 32)
        for at, count in ((i, low), (i + 32, high)):
            bit = (1 << at) - (1 << 64 if at == 63 else 0)
            bits = bits.bitwiseOR(F.when(count * 2 > total, F.lit(bit).cast("long"))
                                  .otherwise(F.lit(0).cast("long")))
    return bits


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (long) of documents with distinct keys.

    A text that is null or has no words gets fingerprint 0. Of rows with equal keys, pass
    one: their votes would add up.
    """
    found = F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)
    unit = F.shiftright(F.length(text_or_empty(text)), UNIT_BITS) + 1
    each = docs.select(*keys, unit.alias("_unit"), F.explode_outer(found).alias("_word"))
    return (each.groupBy(*keys).agg(*votes(F.col("_word"), F.col("_unit")))
            .select(*keys, majority(F.col("_total")).alias("fingerprint")))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(64.0)


def agreeing_blocks(n: int, radius: int = RADIUS) -> int:
    """How many blocks a bucket's key takes, so that ``n`` evenly spread fingerprints
    have about as many buckets."""
    return next(k for k in range(2, 64) if 64 * k // (radius + k) >= min(n.bit_length(), 40))


def block_masks(radius: int, agreeing: int) -> list[Column]:
    """The bits of every choice of ``agreeing`` of the ``radius + agreeing`` blocks."""
    edges = [64 * i // (radius + agreeing) for i in range(radius + agreeing + 1)]
    blocks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, agreeing)]
    return [F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks]


def in_tables(prints: DataFrame, masks: list[Column]) -> DataFrame:
    """Every row once per table, with ``table`` and the ``bits`` that key its bucket."""
    return prints.select("*", F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(m).alias("bits"))
        for i, m in enumerate(masks)])).alias("_key")).select("*", "_key.*").drop("_key")


def near_fingerprints(prints: DataFrame, radius: int = RADIUS, agreeing: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct values of ``fingerprint`` that differ in at
    most ``radius`` bits. Documents that share a fingerprint are its members.

    Any number of ``agreeing`` blocks gives the same pairs. Their number grows with the
    square of a group of near fingerprints; ``near_counts`` does without them.
    """
    table = in_tables(prints.select("fingerprint").distinct(), block_masks(radius, agreeing))
    a, b = (table.withColumnRenamed("fingerprint", name) for name in ("a", "b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius
    return (a.join(b, ["table", "bits"]).filter((F.col("a") < F.col("b")) & close)
            .select("a", "b").distinct())


def near_counts(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, near_id, n_near) for rows (fingerprint, id).

    ``n_near`` counts the other fingerprints within the radius; ``near_id`` is the smallest
    id that has one of them or the fingerprint itself. Equal fingerprints are compared once.
    A member meets its bucket in rows of ``BLOCK_ROWS`` and counts there, so no pairs are
    emitted; two fingerprints count in the first table they share.
    """
    each = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    masks = block_masks(radius, agreeing_blocks(each.count(), radius))
    members, bucket = in_tables(each, masks), ["table", "bits"]
    place = F.row_number().over(Window.partitionBy(*bucket).orderBy("fingerprint")) - 1
    blocks = (members.withColumn("_block", F.floor(place / BLOCK_ROWS)).groupBy(*bucket, "_block")
              .agg(F.collect_list(F.struct("fingerprint", "id")).alias("_others"))
              .filter((F.col("_block") > 0) | (F.size("_others") > 1)))

    def counts(other: Column) -> Column:
        unlike = other["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        shared = F.coalesce(*[F.when(unlike.bitwiseAND(m) == 0, i) for i, m in enumerate(masks)])
        return F.bit_count(unlike).between(1, radius) & (shared == F.col("table"))

    found = (members.join(blocks, bucket).select("fingerprint", F.filter("_others", counts).alias("_near"))
             .groupBy("fingerprint").agg(F.sum(F.size("_near")).alias("n_near"),
                                         F.min(F.array_min(F.col("_near.id"))).alias("_least")))
    return each.join(found, "fingerprint", "left").select(
        "fingerprint", F.least("id", "_least").alias("near_id"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def next_documents(docs: DataFrame) -> DataFrame:
    """(_id, _hash, _half, next_id, next_hash): each distinct document's successor
    by descending doc_id, the first one following the last.

    Narrow rows are dealt into ranges and sorted inside them; only the edges of
    the ranges meet in one place.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("_hash")]
    keys = docs.select("doc_id", "_id", "_hash", F.length("text").alias("_n")).distinct()
    line = staged(keys.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_at", F.monotonically_increasing_id()), "order")
    edges = (line.groupBy(F.shiftright("_at", 33).alias("_part"))
             .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    follow = F.lead("_first").over(Window.orderBy("_part"))
    top = F.min("_first").over(Window.partitionBy())
    edges = edges.select(F.col("_last").alias("_at"), F.coalesce(follow, top).alias("_jump"))
    following = line.select(F.col("_at").alias("_next"), F.col("_id").alias("next_id"),
                            F.col("_hash").alias("next_hash"))
    return (line.join(edges, "_at", "left")
            .withColumn("_next", F.coalesce("_jump", F.col("_at") + 1)).join(following, "_next")
            .select("_id", "_hash", F.floor(F.col("_n") / 2).cast("int").alias("_half"),
                    "next_id", "next_hash"))


def edited_documents(docs: DataFrame, links: DataFrame) -> DataFrame:
    """(_id, _hash, text, edited), repeated rows once: the second half of every text
    replaced by the beginning of the next document."""
    text = F.col("text")
    lent = (links.join(docs.withColumnsRenamed({"_id": "next_id", "_hash": "next_hash"}),
                       ["next_id", "next_hash"])
            .groupBy("_id", "_hash").agg(F.first("_half").alias("_half"), F.first(
                F.substring(text, F.lit(1), F.col("_half"))).alias("_lent")))
    own = F.substring(text, F.lit(1), F.length(text) - F.col("_half"))
    return docs.join(lent, ["_id", "_hash"]).dropDuplicates(["_id", "_hash"]).select(
        "_id", "_hash", "text", F.concat(own, "_lent").alias("edited"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, of an edited copy, and how near they are.

    ``n_near`` and ``near_id`` tell how many other fingerprints lie within ``RADIUS`` bits,
    and the smallest doc_id with such a fingerprint or the same (-1: one without doc_id).
    Null texts count as empty; every row of the table gives a row, repeated ones too.
    """
    docs, text, keys = read(spark, tables_dir, "documents", "doc_id", "text"), text_or_empty(), ["_id", "_hash"]
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("_id"),
                       F.xxhash64("doc_id", text).alias("_hash"), text.alias("text"))
    links = staged(next_documents(docs), "successors")
    edited = edited_documents(docs.select(*keys, "text"), links)
    both = edited.select(*keys, F.explode(F.array(
        F.struct(F.lit(False).alias("new"), "text"),
        F.struct(F.lit(True).alias("new"), F.col("edited").alias("text")))).alias("_v"))
    prints = fingerprints(both.select(*keys, "_v.*"), [*keys, "new"]).groupBy(*keys).agg(
        F.max(F.when(~F.col("new"), F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("new"), F.col("fingerprint"))).alias("changed"))
    facts = edited.select(*keys, F.length("text").cast("long").alias("n_chars"),
                          F.sha2("edited", 256).alias("edited_sha256"))
    found = staged(prints.join(facts, keys).join(links.drop("_half"), keys), "fingerprints")
    following = found.select(F.col("_id").alias("next_id"), F.col("_hash").alias("next_hash"),
                             F.col("own").alias("following"))
    near = near_counts(found.select(F.col("own").alias("fingerprint"), F.col("_id").alias("id")))
    found = found.join(near.withColumnRenamed("fingerprint", "own"), "own")
    as_text = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return (docs.select("doc_id", *keys).join(found.join(following, ["next_id", "next_hash"]), keys)
            .select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
                    as_text("changed").alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next"), "n_near", "near_id"))
