"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into leaf blocks, runs of text that no block element interrupts. Each block is
described by the elements it lies in and by its text, and the field labels the page's whole
sequence of blocks as main text or not, by Viterbi's algorithm. It is trained on labelled pages
that ``page_layouts`` composes.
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

from siterank.llm.hashing import slices
from siterank.llm.page_layouts import MAIN_MARK, labelled_pages
from siterank.sources.tables import spread, table_path

# Stored pages whose words fill the training pages, and the number of those pages.
SAMPLE, TRAINING_PAGES = 100, 1200

_ATTRIBUTES = r"""((?:"[^"]*"|'[^']*'|[^>"'])*+)"""
# Comments, images without content, elements whose content is no text of the page, tags, and declarations.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{_ATTRIBUTES[1:-1]}(?<=/)>|<(script|style|template|noscript|textarea|select|svg|title|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][\w:-]*){_ATTRIBUTES}>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Za-z][a-z]*")
# Elements that stand within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


@dataclass
class Block:
    """A leaf block: its text, and the features of where it lies and what it says."""

    text: str
    features: frozenset[str]


def _singular(word: str) -> str:
    return word[:-1] if len(word) > 3 and word[-1] == "s" else word


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page that hold any text, in page order."""
    found: list[Block] = []
    parts: list[str] = []
    linked = 0
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, stack[-1][1] | _text_features(text, linked)))
        parts.clear()
        linked = 0

    def leave(name: str, within: frozenset[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == name:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    at = 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(html.unescape(page[at : tag.start()]))
            linked += (tag.start() - at) * ("in a" in stack[-1][1] and any(name == "a" for name, _ in stack[-4:]))
        at = tag.end()
        if tag[1]:
            parts.append(" ")
        if not tag[4]:
            continue
        name = tag[4].lower()
        if name not in INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        if tag[3]:
            leave(name)
        elif name not in VOID:
            if name not in INLINE:
                leave("p", frozenset({"div", "article", "section", "td", "li"}))
            if name in ("li", "dt", "dd", "tr", "td", "th", "option"):
                leave(name, frozenset({"ul", "ol", "dl", "table"}))
            own = {f"in {name}"}
            for value in _NAMES.finditer(tag[5]):
                own.update(f"named {_singular(word.lower())}" for word in _WORDS.findall(value[1] or value[2] or value[3] or ""))
            outer = stack[-1][1]
            stack.append((name, outer if own <= outer else outer | own))
    parts.append(html.unescape(page[at:]))
    close()
    return found


def _text_features(text: str, linked: int) -> frozenset[str]:
    words = text.count(" ") + 1
    return frozenset((
        f"words {min(words, 64).bit_length()}", f"linked {min(4, 4 * linked // len(text))}", "sentence" if text[-1] in ".!?\"”»" else "no sentence",
        "copyright" if "©" in text else "no copyright", "any"))


class ChainField:
    """A conditional random field over two labels, 1 for main text."""

    def __init__(self, pages: list[tuple[list[frozenset[str]], list[int]]], passes: int = 12, rate: float = 0.2, decay: float = 1e-4):
        """Fits the weights by stochastic gradient ascent on the likelihood of the labelled pages."""
        self.index = {f: i for i, f in enumerate(sorted({f for rows, _ in pages for row in rows for f in row}))}
        self.weights = np.zeros(len(self.index))
        self.steps = np.zeros((2, 2))
        order = np.random.default_rng(11)
        coded = [([self._code(row) for row in rows], np.array(labels)) for rows, labels in pages if rows]
        for turn in range(passes):
            pace = rate / (1 + turn)
            for i in order.permutation(len(coded)):
                rows, labels = coded[i]
                single, pair = self._expected(rows)
                for row, wrong in zip(rows, labels - single, strict=True):
                    self.weights[row] += pace * wrong
                np.add.at(self.steps, (labels[:-1], labels[1:]), pace)
                self.steps -= pace * pair
                self.weights *= 1 - pace * decay
        self._plain = self.weights.tolist()

    def _code(self, row: frozenset[str]) -> list[int]:
        return [self.index[f] for f in row if f in self.index]

    def _expected(self, rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """The probability of main text for each block, and the expected number of each label step."""
        scores = np.array([[0.0, self.weights[row].sum()] for row in rows])
        forward, backward = scores.copy(), np.zeros_like(scores)
        for k in range(1, len(rows)):
            forward[k] += np.logaddexp(*(forward[k - 1][:, None] + self.steps))
        for k in range(len(rows) - 2, -1, -1):
            backward[k] = np.logaddexp(*(self.steps + scores[k + 1] + backward[k + 1]).T)
        total = np.logaddexp(*forward[-1])
        pairs = forward[:-1, :, None] + self.steps + (scores + backward)[1:, None, :] - total
        return np.exp(forward[:, 1] + backward[:, 1] - total), np.exp(pairs).sum(axis=0)

    def decode(self, rows: list[frozenset[str]]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        index, weights = self.index, self._plain
        (stay_out, enter), (leave, stay_in) = self.steps.tolist()
        out, main, back = 0.0, 0.0, []
        for k, row in enumerate(rows):
            score = sum(weights[index[f]] for f in row if f in index)
            if k == 0:
                main = score
                continue
            back.append((main + leave > out + stay_out, main + stay_in > out + enter))
            out, main = max(out + stay_out, main + leave), max(out + enter, main + stay_in) + score
        labels = [main > out] if rows else []
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]


def fit_field(texts: list[str], pages: int = TRAINING_PAGES) -> ChainField:
    """A field trained on composed pages, whose words come from the given texts."""
    labelled = []
    for page in labelled_pages(texts, pages):
        found = blocks(page)
        plain = blocks(page.replace(MAIN_MARK, ""))
        labelled.append(([b.features for b in plain], [int(MAIN_MARK in b.text) for b in found]))
    return ChainField(labelled)


def main_text(page: str | None, field: ChainField) -> str:
    """The main text of a page, one line per block; empty for a null page or one without any."""
    found = blocks(page or "")
    return "\n".join(b.text for b, keep in zip(found, field.decode([b.features for b in found]), strict=True) if keep)


def extract_text(pages: DataFrame, field: ChainField) -> DataFrame:
    """For each row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points."""
    shared = pages.sparkSession.sparkContext.broadcast(field)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page, shared.value) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    return spread(pages.select("page_id", "url", "html")).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page. A bounded sample of the pages lends the training pages its words."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    # Ids are chosen first, so that only the chosen pages leave their tasks.
    chosen = [row.page_id for row in pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE).collect()]
    sample = pages.where(F.col("page_id").isin(chosen)).groupBy("page_id").agg(F.min("html").alias("html")).orderBy("page_id")
    texts = [b.text for row in sample.collect() for b in blocks(row.html or "")]
    return extract_text(pages, fit_field(texts))
