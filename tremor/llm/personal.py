"""Personal data in texts, found by weak supervision.

Fixed patterns find emails, IP addresses, card and phone numbers; these spans always
count. Looser patterns propose further spans: masked emails, national phone numbers,
numbers written like identity numbers. Labelers vote on every span: its format
(regular expressions), lists of known endings and prefixes (gazetteer), and the words
before it (context). Expectation-maximisation estimates from all spans how reliable
each labeler is, and a logistic classifier of the spans' evidence is trained on the
resulting probabilities. Proposed spans that it accepts are added.

The evidence of a span is a few bits, so all spans of a corpus reduce to a small
table of counts: fitting sees every document and gathers at most ``2 ** BITS`` rows
per kind.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tremor.llm.tables import read, staged

#: In the order in which spans of one position are listed.
KINDS = ("email", "ip", "card", "phone", "id")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

MASKED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}"
                    r"(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]{2,63})+")
NATIONAL = re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])")
IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Common endings of mail domains, card issuers' first digits, country codes.
ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu", "it")
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
COUNTRIES = ("1", "33", "34", "39", "44", "49", "61", "81", "86", "91")
HINTS = re.compile(r"\b(?:e-?mail|contact|write|reach|phone|call|tel|mobile|fax|card|visa|pay|"
                   r"ip|host|address|ssn|social security|telefon|courriel|correo)\b", re.I)
DENIALS = re.compile(r"\b(?:version|order|invoice|isbn|part|serial|ticket|example|ref)\b", re.I)
CONTEXT = 40

#: Bits of evidence: format, gazetteer, hint before, denial before, free-standing, fixed pattern.
BITS = 6
SPANS = ArrayType(StructType([StructField(n, IntegerType())
                              for n in ("start", "rank", "end", "evidence")]))


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, searched from each @ to keep long runs linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def digits_of(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def fixed(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind's rank, end) of the fixed patterns' matches."""
    for start, end in emails(text):
        yield start, 0, end
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield m.start(), 2, m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            yield m.start(), 3, m.end()


def proposed(text: str) -> Iterator[tuple[int, int, int]]:
    if "at)" in text or "at]" in text:
        yield from ((m.start(), 0, m.end()) for m in MASKED.finditer(text))
    yield from ((m.start(), 3, m.end()) for m in NATIONAL.finditer(text))
    yield from ((m.start(), 4, m.end()) for m in IDENTITY.finditer(text))


def evidence(text: str, start: int, rank: int, end: int, sure: bool) -> int:
    value, before = text[start:end], text[max(0, start - CONTEXT):start]
    digits = digits_of(value)
    form = (value.count("@") == 1 and ".." not in value, value[0] != "0",
            len(set(digits)) > 2, len(digits) >= 10, digits[:3] not in ("000", "666"))[rank]
    listed = (re.split(r"[^a-z]+", value.lower())[-1] in ENDINGS, not digits.startswith("0"),
              digits.startswith(ISSUERS), digits.startswith(COUNTRIES) or "(" in value,
              digits[:1] != "9")[rank]
    free = not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum())
    bits = (form, listed, HINTS.search(before), DENIALS.search(before), free, sure)
    return sum(1 << i for i, b in enumerate(bits) if b)


def spans_of(text: str) -> list[dict]:
    """Fixed and proposed spans; a proposal that touches a fixed span is left out."""
    sure = sorted(fixed(text))
    taken = np.array([(s, e) for s, _, e in sure], np.int64).reshape(-1, 2)
    found = [(s, r, e, True) for s, r, e in sure]
    found += [(s, r, e, False) for s, r, e in proposed(text)
              if not ((taken[:, 0] < e) & (taken[:, 1] > s)).any()]
    return [{"start": s, "rank": r, "end": e, "evidence": evidence(text, s, r, e, f)}
            for s, r, e, f in sorted(found)]


@F.arrow_udf(SPANS)
def candidate_spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "rank", "end", "evidence")]))
    return pa.array((spans_of(t.as_py() or "") for t in texts), kind)


def votes(codes: np.ndarray) -> np.ndarray:
    """Votes of the labelers (format, gazetteer, context, setting): 1 for, -1 against,
    0 none."""
    bit = lambda i: (codes >> i & 1).astype(int)
    return np.column_stack([2 * bit(0) - 1, bit(1), bit(2) - bit(3), 2 * bit(4) - 1])


def reliabilities(vote: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is personal data, by expectation-maximisation over
    the chances of every vote given the truth; starts from the majority."""
    p = 1 / (1 + np.exp(-vote.sum(1)))
    for _ in range(rounds):
        odds = np.log(((counts * p).sum() + 1) / ((counts * (1 - p)).sum() + 1))
        total = np.full(len(p), odds)
        for column in vote.T:
            for v in (-1, 0, 1):
                here = column == v
                yes = ((counts * p)[here].sum() + 1) / ((counts * p).sum() + 3)
                no = ((counts * (1 - p))[here].sum() + 1) / ((counts * (1 - p)).sum() + 3)
                total[here] += np.log(yes / no)
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return p


def span_inputs(ranks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    bits = codes[:, None] >> np.arange(BITS - 1) & 1
    return np.column_stack([np.ones(len(codes)), np.eye(len(KINDS))[ranks], bits])


def fit_spans(ranks: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier fitted to the probabilities by Newton steps."""
    x, target = span_inputs(ranks, codes), reliabilities(votes(codes), counts)
    weights, share = np.zeros(x.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (share * (target - p)) - 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def find_personal(docs: DataFrame, *columns: str, accept: float = 0.7) -> DataFrame:
    """The named ``columns`` of ``docs`` (text, ...) with ``spans``: sorted (start,
    rank in KINDS, end, evidence) in code points.

    Fixed spans carry the evidence bit ``2 ** (BITS - 1)``; proposed ones are kept if
    the classifier gives them at least ``accept``. A null text has no spans; a column
    named spans is replaced. The result is a written table.
    """
    columns = [c for c in columns if c.lower() != "spans"]
    found = staged(docs.select(*columns, candidate_spans("text").alias("spans")), "personal-spans")
    seen = (found.select(F.explode("spans").alias("s"))
            .groupBy("s.rank", "s.evidence").count().toPandas())
    every = np.arange(len(KINDS) << BITS)
    ranks, codes = every >> BITS, every & ((1 << BITS) - 1)
    weights = fit_spans(seen["rank"].to_numpy(int), seen["evidence"].to_numpy(int),
                        seen["count"].to_numpy(float))
    chance = 1 / (1 + np.exp(-span_inputs(ranks, codes) @ weights))
    kept = every[(chance >= accept) | (codes >> (BITS - 1) == 1)].tolist()
    return found.withColumn("spans", F.filter("spans", lambda s: (
        s["rank"] * (1 << BITS) + s["evidence"]).isin(kept)))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of the text replaced by its kind, as in ``<email>``."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, done = [], 0
            for s in found or ():
                if s["start"] >= done:
                    parts += [text[done:s["start"]], f"<{KINDS[s['rank']]}>"]
                done = max(done, s["end"])
            out.append(text if text is None else "".join([*parts, text[done:]]))
        return pa.array(out, pa.string())

    hit = F.size("spans") > 0
    return docs.withColumn("text", F.when(hit, masked("text", "spans")).otherwise(F.col("text")))


def document_personal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and positions of fixed and added spans."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    found = find_personal(docs, "doc_id")
    sure = F.filter("spans", lambda s: s["evidence"] >= 1 << (BITS - 1))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
    ranks = F.transform(sure, lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{k}")
              for i, k in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listed(sure), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
