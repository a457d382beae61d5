"""Secrets in versioned texts, found with an incremental ledger of blobs.

Every version of a file is addressed by the SHA-256 of its text. The ledger is a
Parquet table of (blob, rules) pairs with the findings of each; a run scans only
texts whose pair is missing, appends what it found and joins the findings back to
every path that ever held the text. Copies cost one scan, a changed rule set
rescans everything once.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.tables import read, text_or_empty
from tremor.session import new_run_dir


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: In the order in which findings of one position are listed.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of hexadecimal digits is one match, so short runs can be skipped in the pattern.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob string, rules string, findings {SPANS}"
#: Matches whose positions are added up together.
RUN = 256


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def matches(text: Column, rule: Rule, rank: int) -> Column:
    """Array of (start, rank, kind, end): leftmost non-overlapping matches in code
    points, those that are too short left out.

    Splitting at the pattern gives the text between matches; the lengths of both
    add up to each match's position. They are added up in runs, since a list that grows
    by one match at a time is copied at each.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.arrays_zip(found.alias("match"), between.alias("gap"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["match"])
        value = F.regexp_extract(x["match"], rule.pattern, rule.group)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                        F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(value) >= rule.least, F.array(span)).otherwise(F.array())
        return F.struct(F.coalesce(end, state["at"]).alias("at"),
                        F.when(x["match"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], kept)).alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    runs = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("runs"))

    def join(state: Column, run: Column) -> Column:
        """Add a run's spans, which count from its own beginning."""
        moved = F.transform(run["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["rank"].alias("rank"),
            s["kind"].alias("kind"), (s["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + run["at"]).alias("at"),
                        F.concat(state["runs"], F.array(moved)).alias("runs"))

    def spans(all_steps: Column) -> Column:
        begins = F.sequence(F.lit(1), F.size(all_steps), F.lit(RUN))
        folded = F.transform(begins, lambda i: F.aggregate(F.slice(all_steps, i, F.lit(RUN)), start, step))
        return F.aggregate(folded, runs, join, lambda s: F.flatten(s["runs"]))

    # Inside a lambda the steps are a value, worked out once.
    found = F.get(F.transform(F.array(steps), spans), F.lit(0))
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def findings(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All rules' matches by start, then by the order of the rules."""
    return F.array_sort(F.concat(*[matches(text, r, i) for i, r in enumerate(rules)]))


def scan_versions(versions: DataFrame, ledger: str,
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` (text, any paths or commits) with ``blob`` and ``findings``.

    ``ledger`` is the ledger's folder; it is made on first use and grows by the
    texts not seen under these rules. Null texts count as empty. Columns named
    blob or findings are replaced.
    """
    spark = versions.sparkSession
    version = F.lit(rules_version(rules))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == version)
    versions = versions.withColumn("blob", F.sha2(text_or_empty(), 256))
    texts = versions.select("blob", text_or_empty().alias("text")).dropDuplicates(["blob"])
    unseen = texts.join(known.select("blob"), "blob", "left_anti")
    (unseen.select("blob", version.alias("rules"), findings(F.col("text"), rules).alias("findings"))
     .write.mode("append").parquet(ledger))
    held = (spark.read.schema(LEDGER).parquet(ledger)
            .filter((F.col("rules") == version) & (F.size("findings") > 0))
            .dropDuplicates(["blob"]).select("blob", "findings"))
    none = F.array().cast(SPANS)
    return (versions.drop("findings").join(held, "blob", "left")
            .withColumn("findings", F.coalesce("findings", none)))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts and positions, copies scanned once."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    found = scan_versions(docs, new_run_dir(spark, "secrets-ledger"))
    basic = F.filter("findings", lambda s: s["kind"] != "pem")
    kinds = F.transform("findings", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).__eq__)).cast("long").alias(f"n_{k}")
              for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
