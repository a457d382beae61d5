"""Main text of web pages, chosen block by block with a recurrent labeller.

A page is read into its text blocks in order. Each block is described by the open
tags, classes and ids around it, its hashed words and a few lengths. A bidirectional
LSTM reads the whole sequence, so that the blocks before and after count, and labels
every block as main text or not.

It learns from a bounded sample of pages. Where a page names its parts (article,
navigation, comments and so on) the names give the labels; further blocks with the
names of unwanted parts are mixed in, and in some pages the name of the article is
hidden, so that words and neighbours have to tell.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import words as W
from tremor.llm.tables import read

MAIN = ("article", "main")
#: Names of elements, classes and ids that hold no main text.
UNWANTED = ("nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "ad",
            "ads", "advert", "advertisement", "banner", "breadcrumb", "comment", "comments", "cookie",
            "consent", "disqus", "newsletter", "notice", "popup", "promo", "related", "share",
            "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget")
MAIN_NAMES, UNWANTED_NAMES = frozenset(MAIN), frozenset(UNWANTED)
NAMES = {n: i for i, n in enumerate(MAIN + UNWANTED)}
OTHER_NAMES, WORD_BUCKETS, HIDDEN = 16, 16, 12
WIDTH = len(NAMES) + OTHER_NAMES + WORD_BUCKETS + 3

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup svg time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source svg track wbr".split())
#: The rest of a tag. A quote counts only where a value begins.
REST = r"(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?!svg(?:\s{REST}|/)(?<=/)>)"
    r"(script|style|noscript|template|svg|iframe|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s>/]*)({REST})>|<[/!?][^>]*>|([^<]+|<)", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that hide their content only if they are closed, and any end of them.
CLOSED = {name: (re.compile(rf"<{name}(?=[\s/>])", re.I), re.compile(rf"</{name}\s*>", re.I))
          for name in ("noscript", "template", "svg")}
SAMPLE_PAGES = 400


def without_unclosed(html: str) -> str:
    """The page with opening tags that no closing tag follows made empty elements, so
    that they do not hide the rest of the page."""
    for begin, end in CLOSED.values():
        if begin.search(html):
            last = max((m.start() for m in end.finditer(html)), default=0)
            html = html[:last] + begin.sub("<wbr", html[last:])
    return html


class Element:
    """An open element: tag, names it gives its blocks, number of elements around it (and
    itself) with unwanted names, and length of the text inside. ``block`` is the innermost
    element around it, or itself, that starts a block."""

    __slots__ = ("tag", "names", "parent", "block", "unwanted", "path", "size")

    def __init__(self, tag: str, found: str, parent: Element | None) -> None:
        self.tag, self.parent, self.size, self.path = tag, parent, 0, ()
        self.block = self if tag not in INLINE else parent and parent.block
        self.names = [tag]
        for name in found.split():
            if name in NAMES:
                self.names.append(name)
            else:
                # A listed word inside a longer name, as in share-price, is another name.
                self.names += [n + "-" if n in NAMES else n for n in re.split(r"[^a-z0-9]+", name) if n]
        self.unwanted = (parent.unwanted if parent else 0) + (
            not UNWANTED_NAMES.isdisjoint(self.names))


def clear_wrappers(elements: list[Element]) -> None:
    """Take the names from all elements around the page's text, which say nothing about
    single blocks: those around its article or, on a page without one, those around its
    first heading that hold most of the text. Of several articles, it is the longest with
    the fewest unwanted names around it, so never a long comment or a teaser beside it."""
    main = [e for e in elements if e.tag in MAIN or not MAIN_NAMES.isdisjoint(e.names)]
    if main:
        inner = max(main, key=lambda e: (-e.unwanted, e.tag == "article", e.size))
        least = 0
    else:
        least = sum(e.size for e in elements if e.parent is None) / 2
        large = [e for e in elements if e.size > least]
        inner = next((e for e in elements if e.tag == "h1"), large[-1] if large else None)
    while inner is not None:
        if inner.size > least or main:
            inner.names = [n for n in inner.names if n in MAIN or n == inner.tag and n not in UNWANTED]
        inner = inner.parent


def blocks(html: str) -> tuple[list[str], list[list[str]], list[float]]:
    """Text, surrounding names and share of linked text of every block, in order.

    Elements keep a link to the one around them, so a page of elements that are never
    closed takes no longer than any other.
    """
    texts, around, links = [], [], []
    stack: list[Element] = []
    elements: list[Element] = []
    parts: list[str] = []
    opened: Counter[str] = Counter()
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            texts.append(text)
            around.append(stack[-1] if stack else None)
            if stack:
                stack[-1].size += len(text)
            links.append(min(linked / len(text), 1.0))
        parts.clear()
        linked = 0

    def leave(last: Callable[[Element], bool]) -> None:
        """Close open elements up to the innermost one that is ``last``."""
        while True:
            element = stack.pop()
            opened[element.tag] -= 1
            if last(element):
                return

    for raw, ending, tag, rest, text in TOKEN.findall(without_unclosed(html)):
        if text:
            parts.append(text)
            linked += len(text) if any(e.tag == "a" for e in stack[-3:]) else 0
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if not tag or tag in EMPTY and tag in INLINE:
            continue
        if tag not in INLINE:
            close()
        if ending:
            if opened[tag]:
                leave(lambda e: e.tag == tag)
        elif tag not in EMPTY:
            inner = stack[-1].block if stack else None
            if tag not in INLINE and inner and inner.tag == ("li" if tag == "li" else "p"):
                leave(lambda e: e is inner)
            found = " ".join(a or b or c for a, b, c in NAMED.findall(rest)).lower()
            stack.append(Element(tag, found, stack[-1] if stack else None))
            elements.append(stack[-1])
            opened[tag] += 1
    close()
    for e in reversed(elements):
        if e.parent:
            e.parent.size += e.size
    clear_wrappers(elements)
    for e in elements:
        outer = e.parent.path if e.parent else ()
        e.path = outer + tuple(n for n in dict.fromkeys(e.names) if n not in outer)
    named = [list(e.path) if e else [] for e in around]
    if any(not MAIN_NAMES.isdisjoint(p) for p in named):
        # Outside a named article, parts of longer names tell what a block is.
        named = [[n.rstrip("-") for n in p] if MAIN_NAMES.isdisjoint(p) else p for p in named]
    return texts, named, links


def describe(texts: list[str], paths: list[list[str]], links: list[float]) -> np.ndarray:
    """One row per block: names around it, hashed words, length, links, sentence ends."""
    x = np.zeros((len(texts), WIDTH))
    for i, path in enumerate(paths):
        for name in path:
            at = NAMES.get(name)
            x[i, len(NAMES) + zlib.crc32(name.encode()) % OTHER_NAMES if at is None else at] = 1
    base = len(NAMES) + OTHER_NAMES
    for t in W.slices(pa.array(texts, pa.string())):
        found = W.words(t, W.ALNUM, W.LOWER)
        block = np.repeat(np.arange(t.first, t.last), np.diff(found.at))
        cell = block * WORD_BUCKETS + (found.hash % np.uint64(WORD_BUCKETS)).astype(np.int64)
        count = np.bincount(cell, minlength=len(texts) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
        x[:, base:base + WORD_BUCKETS] += count
    x[:, base:base + WORD_BUCKETS] /= np.maximum(x[:, base:base + WORD_BUCKETS].sum(1), 1)[:, None]
    x[:, -3] = [np.log1p(len(t)) / 8 for t in texts]
    x[:, -2] = links
    x[:, -1] = [t.endswith((".", "!", "?")) for t in texts]
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Steps(NamedTuple):
    """Rows of all pages' blocks by step; longer pages come first in every step."""

    rows: list[np.ndarray]

    @staticmethod
    def of(lengths: np.ndarray, backwards: bool) -> Steps:
        first = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        return Steps([(first + lengths - 1 - t if backwards else first + t)[order[:k]]
                      for t, k in enumerate(alive)])


def read_sequence(w: np.ndarray, u: np.ndarray, x: np.ndarray, steps: Steps):
    """LSTM states of every block, and what the way back needs."""
    gates_in, out, kept = x @ w[:-1] + w[-1], np.zeros((len(x), HIDDEN)), []
    h = c = np.zeros((len(steps.rows[0]) if steps.rows else 0, HIDDEN))
    for rows in steps.rows:
        h, c = h[:len(rows)], c[:len(rows)]
        z = gates_in[rows] + h @ u
        i, f, o = (sigmoid(z[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN:])
        new = f * c + i * g
        kept.append((i, f, o, g, c, new, h))
        c, h = new, o * np.tanh(new)
        out[rows] = h
    return out, kept


def slopes(w: np.ndarray, u: np.ndarray, x: np.ndarray, steps: Steps, kept, error: np.ndarray):
    """Gradients of the LSTM's weights for the given error of its states."""
    dz_all, du = np.zeros((len(x), 4 * HIDDEN)), np.zeros_like(u)
    dh = dc = np.zeros((0, HIDDEN))
    for rows, (i, f, o, g, before, c, h) in zip(reversed(steps.rows), reversed(kept)):
        pad = ((0, len(rows) - len(dh)), (0, 0))
        dh, dc, t = np.pad(dh, pad) + error[rows], np.pad(dc, pad), np.tanh(c)
        dc = dc + dh * o * (1 - t ** 2)
        dz = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * t * o * (1 - o),
                        dc * i * (1 - g ** 2)])
        dz_all[rows] = dz
        du += h.T @ dz
        dh, dc = dz @ u.T, dc * f
    return np.vstack([x.T @ dz_all, dz_all.sum(0)]), du


class Labeller(NamedTuple):
    """Input and state weights of both directions, and those of the label."""

    w1: np.ndarray
    u1: np.ndarray
    w2: np.ndarray
    u2: np.ndarray
    label: np.ndarray

    def states(self, x: np.ndarray, lengths: np.ndarray):
        ahead, back = Steps.of(lengths, False), Steps.of(lengths, True)
        a, kept_a = read_sequence(self.w1, self.u1, x, ahead)
        b, kept_b = read_sequence(self.w2, self.u2, x, back)
        return np.hstack([a, b, x, np.ones((len(x), 1))]), (ahead, kept_a), (back, kept_b)

    def main(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self.states(x, lengths)[0] @ self.label > 0


def named_labels(paths: list[list[str]]) -> np.ndarray:
    """Labels from the names of a page's parts; without an article all but the
    unwanted parts are main text."""
    inside = np.array([any(n in MAIN for n in p) for p in paths], bool)
    unwanted = np.array([any(n in UNWANTED for n in p) for p in paths], bool)
    return (inside | ~inside.any()) & ~unwanted


def example(html: str, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    texts, paths, links = blocks(html)
    for _ in range(rng.integers(0, 6) if texts else 0):
        at, name = rng.integers(len(texts)), UNWANTED[rng.integers(len(UNWANTED))]
        texts.insert(at, texts[rng.integers(len(texts))])
        # Some are longer names that only hold a listed word and decide nothing.
        paths.insert(at, [*paths[at], "div", name if rng.random() < 0.8 else name + "-"])
        links.insert(at, float(rng.random() < 0.3))
    y, x = named_labels(paths), describe(texts, paths, links)
    if rng.random() < 0.2:
        x[:, :len(MAIN)] = 0
    return x, y


def fit(pages: DataFrame, rows: int = SAMPLE_PAGES, steps: int = 250, batch: int = 32) -> Labeller:
    """Train on the ``rows`` pages with the smallest hashes of their html."""
    rng = np.random.default_rng(1)
    chosen = (pages.filter(F.length("html") > 0).select("html", F.xxhash64("html").alias("_h"))
              .orderBy("_h").limit(rows).select("html").toLocalIterator())
    data = [e for e in (example(r.html, rng) for r in chosen) if len(e[0])]
    size = lambda *shape: rng.normal(0, 0.1, shape)
    theta = [size(WIDTH + 1, 4 * HIDDEN), size(HIDDEN, 4 * HIDDEN), size(WIDTH + 1, 4 * HIDDEN),
             size(HIDDEN, 4 * HIDDEN), size(2 * HIDDEN + WIDTH + 1)]
    first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    for step in range(1, steps + 1 if data else 1):
        part = [data[i] for i in rng.integers(0, len(data), batch)]
        x, y = np.vstack([p[0] for p in part]), np.concatenate([p[1] for p in part])
        model = Labeller(*theta)
        states, (ahead, kept_a), (back, kept_b) = model.states(x, np.array([len(p[0]) for p in part]))
        error = (sigmoid(states @ model.label) - y) / len(y)
        down = error[:, None] * model.label[:2 * HIDDEN]
        slope = [*slopes(model.w1, model.u1, x, ahead, kept_a, down[:, :HIDDEN]),
                 *slopes(model.w2, model.u2, x, back, kept_b, down[:, HIDDEN:]), states.T @ error]
        for k, s in enumerate(slope):
            first[k] = 0.9 * first[k] + 0.1 * s
            second[k] = 0.999 * second[k] + 0.001 * s ** 2
            theta[k] = theta[k] - 0.02 * (first[k] / (1 - 0.9 ** step)) / (
                np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return Labeller(*theta)


def main_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """page_id, url and ``text``: the main blocks joined by an empty line. A null or
    empty page gives an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                found = [blocks(h.as_py() or "") for h in part.column(2)]
                lengths = np.array([len(f[0]) for f in found])
                texts, paths, links = ([v for f in found for v in f[k]] for k in range(3))
                main = labeller.main(describe(texts, paths, links), lengths)
                ends = np.cumsum(lengths)
                out = ["\n\n".join(t for t, m in zip(f[0], main[e - n:e]) if m)
                       for f, n, e in zip(found, lengths, ends)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(out, pa.string())],
                                                 ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read(spark, tables_dir, "pages", "page_id", "url", "html")
    return main_text(pages, fit(pages)).withColumn("n_chars", F.length("text").cast("long"))
