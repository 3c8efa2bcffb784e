"""Main text of web pages by a linear-chain conditional random field over the leaf blocks of the page.

A page is a sequence of blocks: runs of text between block-level tags.  Each has features of its
ancestors (tags, class and id words) and of its text.  The model is trained on labelled pages by gradient ascent on their
likelihood, and the best labelling of a whole page is found by Viterbi's algorithm.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawl.llm.common import documents
from trawl.llm.labelled_pages import labelled_page

TRAINING_PAGES = 500
ATTRIBUTES = r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+"
#: Comments, elements without text of the page, tags, and declarations.  A tag without an end goes on to the end of the page.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{ATTRIBUTES}(?<=/)>|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_WORD = re.compile(r"[a-z]+")
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {"p", "li", "tr", "td", "th", "dt", "dd", "option"}  # a new one ends an open one
PLAIN = {"html", "body", "div", "section", "span", "p", "ul", "ol", "li", "table", "tbody", "tr", "td"}


@dataclass
class Block:
    text: str
    path: tuple[str, ...]  # features of the ancestors, outermost first
    linked: int  # characters inside links


def _own_features(tag: str, attributes: str) -> str:
    """An element's tag and the words of its class, id and role."""
    words = {w for m in NAMES.finditer(attributes) for w in NAME_WORD.findall((m[1] or m[2] or m[3] or "").lower())} if attributes else ()
    return " ".join([tag, *sorted(words)])


def blocks(page: str) -> list[Block]:
    """Leaf blocks in page order, with references decoded and white space collapsed; never fails on broken markup."""
    found: list[Block] = []
    open_tags: list[str] = []
    path: list[str] = []
    pieces: list[str] = []
    linked, in_link, at = 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            found.append(Block(text, tuple(path), linked))
        pieces.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append(page[at:m.start()])
            linked += (m.start() - at) * (in_link > 0)
        at = m.end()
        if not m[3]:
            continue
        tag, ends = m[3].lower(), m[2] == "/"
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if ends else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        close()
        if ends:
            if tag in open_tags:
                cut = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del open_tags[cut:], path[cut:]
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in CLOSES_ITSELF and open_tags and open_tags[-1] == tag:
                open_tags.pop(), path.pop()
            open_tags.append(tag)
            path.append(_own_features(tag, m[4]))
    pieces.append(page[at:])
    close()
    return found


def path_features(path: tuple[str, ...]) -> set[str]:
    """Tags and name words of all ancestors, and of the nearest one that is not a plain container."""
    out = {f"in:{w}" for element in path for w in element.split(" ")} | {f"own:{path[-1].split(' ')[0]}" if path else "own:"}
    telling = next((e for e in reversed(path) if set(e.split(" ")) - PLAIN), "")
    return out | {f"near:{w}" for w in telling.split(" ") if w not in PLAIN}


def text_features(block: Block) -> list[str]:
    n = len(block.text)
    return [f"length:{min(10, n.bit_length())}", f"linked:{min(4, 4 * block.linked // n)}", "stop" if block.text[-1] in ".!?:;\"'”»)" else "open", "mark" if block.text[0] in "©®™•|»" else "word"]


@dataclass
class PageModel:
    """``weights`` per feature for 'main' over 'other'; ``steps[a, b]`` for label b after a; ``start`` for a first 'main'."""

    weights: dict[str, float]
    steps: list[list[float]]
    start: float

    def label(self, page: list[Block], known: dict[tuple[str, ...], float]) -> list[int]:
        """The most probable labels of a page's blocks (1: main text), by Viterbi's algorithm."""
        get, (stay0, to1), (to0, stay1) = self.weights.get, *self.steps
        other, main, back = 0.0, self.start, []
        for i, block in enumerate(page):
            if (score := known.get(block.path)) is None:
                score = known[block.path] = sum(get(f, 0.0) for f in path_features(block.path))
            score += sum(get(f, 0.0) for f in text_features(block))
            if i:
                from0, from1 = other + to1 > main + stay1, other + stay0 >= main + to0
                back.append((0 if from1 else 1, 0 if from0 else 1))
                other, main = max(other + stay0, main + to0), max(other + to1, main + stay1)
            main += score
        labels = [int(main > other)] if page else []
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def _log_sum(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train(pages: list[tuple[list[Block], list[int]]], rounds: int = 150, rate: float = 0.3, penalty: float = 1e-3) -> PageModel:
    """Maximise the likelihood of the labels by adaptive gradient steps over all pages."""
    pages = [p for p in pages if p[0]]
    index: dict[str, int] = {}
    features = [[[index.setdefault(f, len(index)) for f in [*path_features(b.path), *text_features(b)]] for b in page] for page, _ in pages]
    longest, width = max(len(p) for p in features), max(len(b) for p in features for b in p)
    table = np.full((len(pages), longest, width), len(index))
    for i, page in enumerate(features):
        for j, block in enumerate(page):
            table[i, j, :len(block)] = block
    sizes = np.array([len(p) for p in features])
    truth = np.zeros((len(pages), longest), int)
    for i, (_, labels) in enumerate(pages):
        truth[i, :len(labels)] = labels
    real = np.arange(longest) < sizes[:, None]
    weights, steps, start = np.zeros(len(index) + 1), np.zeros((2, 2)), np.zeros(1)
    sums = [np.full_like(x, 1e-6) for x in (weights, steps, start)]
    for _ in range(rounds):
        emit = np.stack([np.zeros((len(pages), longest)), weights[table].sum(axis=2)], axis=2)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[:, 0] = emit[:, 0] + np.array([0.0, start[0]])
        for t in range(1, longest):
            moved = _log_sum(forward[:, t - 1, :, None] + steps, 1) + emit[:, t]
            forward[:, t] = np.where(real[:, t, None], moved, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = _log_sum(steps + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(real[:, t + 1, None], moved, 0.0)
        total = _log_sum(forward[:, -1], 1)
        main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None])
        miss = np.where(real, truth - main, 0.0)
        slopes = [np.bincount(table.ravel(), np.repeat(miss.ravel(), width), len(weights)), np.zeros((2, 2)), np.array([miss[:, 0].sum()])]
        both = np.exp(forward[:, :-1, :, None] + steps + (emit + backward)[:, 1:, None, :] - total[:, None, None, None])
        for a in (0, 1):
            for b in (0, 1):
                slopes[1][a, b] = (((truth[:, :-1] == a) & (truth[:, 1:] == b)) - both[:, :, a, b])[real[:, 1:]].sum()
        for value, slope, seen in zip((weights, steps, start), slopes, sums, strict=True):
            slope = slope / len(pages) - penalty * value
            seen += slope**2
            value += rate * slope / np.sqrt(seen)
        weights[-1] = 0.0
    return PageModel({f: float(weights[i]) for f, i in index.items()}, steps.tolist(), float(start[0]))


def labelled_blocks(pieces: list[tuple[str, int | None]]) -> tuple[list[Block], list[int]]:
    """Blocks of a labelled page and the label of each: that of the first piece of text in it."""
    page = blocks("".join(text for text, _ in pieces))
    texts, labels, at = [(" ".join(t.split()), label) for t, label in pieces if label is not None and t.strip()], [], 0
    for block in page:
        labels.append(texts[at][1])
        size = 0
        while at < len(texts) and size < len(block.text.replace(" ", "")):
            size += len(texts[at][0].replace(" ", ""))
            at += 1
    return page, labels


def extract_main_text(pages: DataFrame, model: PageModel, page: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page: its blocks, one a line, or an empty string; null pages have none.

    An existing column named ``into`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(vars(model))

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted, known = PageModel(**shared.value), {}
        for batch in batches:
            out = []
            for value in batch.to_pylist():
                found = blocks(value or "")
                out.append("\n".join(b.text for b, main in zip(found, fitted.label(found, known), strict=True) if main))
                if len(known) > 100_000:
                    known.clear()
            yield pa.array(out, pa.string())

    return pages.withColumn(into, F.arrow_udf(extract, "string")(F.col(page)))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, notices, adverts, comments and other surroundings.

    One row per page: ``page_id``, ``url``, ``text``, ``n_chars``.
    """
    model = train([labelled_blocks(labelled_page(seed)) for seed in range(TRAINING_PAGES)])
    found = extract_main_text(documents(spark, folder, "pages").select("page_id", "url", "html"), model)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
