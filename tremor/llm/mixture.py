"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Whole passes over the source (epochs) are taken
first; what remains of the budget goes to single documents, drawn with
Efraimidis-Spirakis keys: an exponential variate divided by the document's
quality weight, smallest keys first. Keys depend on the document alone, so a
document is in the mix exactly if its key does not exceed the cut key of its
source. Finding that key takes sums per (source, key bucket) and a running sum
inside one bucket per source; texts are never shuffled, and a source holding a
third of all rows is spread over all its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.tables import read, staged, text_or_empty
from tremor.operators.ranking import positions

WORD = r"[^\x20\x09-\x0D]+"
#: Words made of letters, with a closing punctuation mark at most.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}+[.,;:!?]?(?![^\x20\x09-\x0D])"
#: Parts that the keys of a source are dealt into.
KEY_BUCKETS = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def plain_share(text: Column) -> Column:
    """Quality weight from 0.05 to 1.05: the share of plain words."""
    words = F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1))
    return F.lit(0.05) + F.regexp_count(text, F.lit(PLAIN_WORD)) / words


def sampling_key(weight: Column, seed: int, *identity: Column) -> Column:
    """Exponential variate over weight, the same for the same identity and seed."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11)
    return -F.log((bits + F.lit(1)) / F.lit(float(2 ** 53))) / weight


def _sized(docs: DataFrame, quality: Column, seed: int) -> DataFrame:
    text = text_or_empty()
    return docs.withColumns({
        "_source": F.struct(F.col("source").isNull().alias("missing"),
                            F.coalesce("source", F.lit("")).alias("name")),
        "_size": word_count(text),
        "_key": sampling_key(quality, seed, F.col("doc_id"), text),
    }).withColumn("_bucket", F.floor(F.col("_key") / (F.col("_key") + 1) * KEY_BUCKETS))


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """``_target`` words for rows of (_source, _source_size).

    Sources ordered by code point, a missing name last, weigh ``weights`` in turn
    and divide ``share`` times all words. A source stops at ``most`` times its own
    size; the excess goes to the others by weight until none is above.
    """
    ranked = positions(sources, [], [F.col("_source")],
                       F.struct("_source.missing", F.substring("_source.name", 1, 2)), "_place")
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))),
                        ((F.col("_place") - 1) % len(weights) + 1).cast("int"))
    weighed = staged(ranked.select("_source", "_source_size", turn.alias("_weight")), "sources")
    ceiling = F.col("_source_size") * F.lit(float(most))
    level, total = 0.0, None
    while True:
        full = F.col("_weight") * F.lit(level) >= ceiling
        row = weighed.agg(F.sum("_source_size").alias("all"),
                          F.sum(F.when(full, ceiling)).alias("full"),
                          F.sum(F.when(~full, F.col("_weight"))).alias("open")).first()
        total = share * (row["all"] or 0)
        if not row["open"]:
            break
        higher = (total - (row["full"] or 0.0)) / row["open"]
        if higher <= level:
            break
        level = higher
    return weighed.withColumn("_target", F.least(ceiling, F.col("_weight") * F.lit(level)))


def selection(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole epochs, and the bucket and key where single picks end."""
    size = F.col("_source_size")
    plan = targets.withColumn(
        "_epochs", F.when(size > 0, F.floor(F.col("_target") / size)).otherwise(0))
    plan = plan.withColumn("_rest", F.col("_target") - F.col("_epochs") * size)
    before = (Window.partitionBy("_source").orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    last = (sized.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_words"))
            .withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
            .join(plan.select("_source", "_rest"), "_source")
            .filter((F.col("_before") < F.col("_rest"))
                    & (F.col("_before") + F.col("_words") >= F.col("_rest"))))
    inside = Window.partitionBy("_source", "_bucket").orderBy("_key")
    picked = (sized.join(last, ["_source", "_bucket"])
              .withColumn("_upto", F.col("_before") + F.sum("_size").over(inside))
              .filter(F.col("_upto") - F.col("_size") / 2 <= F.col("_rest"))
              .groupBy("_source").agg(F.max("_key").alias("_cut_key")))
    return (plan.join(last.select("_source", F.col("_bucket").alias("_cut_bucket")),
                      "_source", "left")
            .join(picked, "_source", "left"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
        most: float = 2.0, quality: Column | None = None, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with ``size``, ``source_size``,
    ``target`` and ``copies``, the times the mix takes the whole document.

    Columns of those names are replaced. A null text or one without words has
    size 0; a null source is a source of its own. Rows equal in doc_id and text
    are taken or left together. An empty table gives an empty result.
    """
    quality = plain_share(text_or_empty()) if quality is None else quality
    kept = [c for c in docs.columns
            if c.lower() not in ("size", "source_size", "target", "copies")]
    # Counting words costs far more than writing the texts, so sizes and keys are stored with them.
    sized = staged(_sized(docs.select(*kept), quality, seed), "sizes")
    narrow = sized.select("_source", "_size", "_key", "_bucket")
    sources = narrow.groupBy("_source").agg(F.sum("_size").alias("_source_size"))
    plan = selection(narrow, source_targets(sources, weights, share, most))
    plan = staged(plan.drop("_weight", "_rest"), "selection")
    extra = ((F.col("_bucket") < F.col("_cut_bucket"))
             | ((F.col("_bucket") == F.col("_cut_bucket")) & (F.col("_key") <= F.col("_cut_key"))))
    return sized.join(plan, "_source").select(
        *kept, F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_epochs") + F.coalesce(extra, F.lit(False)).cast("long")).alias("copies"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's target."""
    mixed = mix(read(spark, tables_dir, "documents", "doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
