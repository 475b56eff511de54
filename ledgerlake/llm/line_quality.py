"""Line-first cleaning of documents.

Every line is judged on its own; lines that fail are removed, and a document
that loses too large a part of its words with them is rejected.  A line fails
by one of three rules:

* punctuation: too many marks for the letters it has;
* navigation: its words are separated by menu marks such as ``|``;
* boilerplate: stock phrases of page furniture or licensing make up a good part
  of its words.  One such phrase in a long paragraph says nothing about the rest.

Documents that are very short or repeat themselves are rejected before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.words import Block, WordReader, inside, mixed, shingles

#: Characters counted as symbols.
SYMBOLS = b"#*$%&|<>"
#: Characters that separate the entries of a menu.
MENU_MARKS = b"|<>"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "click here", "cookie policy", "cookies to", "enable javascript", "licensed under", "log in to",
    "privacy policy", "released under the", "sign up for", "subscribe to our", "terms of service", "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds: ``marks`` is a line's punctuation per character of its words, ``menu`` its menu marks per word,
    ``stock`` the part of its words in stock phrases from which it fails.

    Lines with fewer words than ``short`` are judged by their phrases only.
    ``lost`` is the part of its words that a document may lose.
    """

    marks: float = 0.15
    menu: float = 0.25
    stock: float = 0.1
    short: int = 3
    lost: float = 0.5
    least_words: int = 10
    repeated: float = 0.2


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words")


class LineJudge:
    """Applies the rules to blocks of texts; one judge serves one task."""

    def __init__(self, rules: LineRules):
        self.rules, self.reader = rules, WordReader(lower=False)
        codes = np.arange(256)
        letter = (codes >= 128) | ((codes >= 48) & (codes < 58)) | ((codes >= 65) & (codes < 91)) | ((codes >= 97) & (codes < 123))
        self.mark = ~letter & ~self.reader.separates
        self.symbol = np.isin(codes, list(SYMBOLS))
        self.menu = np.isin(codes, list(MENU_MARKS))
        self.opens = ~self.reader.separates & ((codes & 0xC0) != 0x80)

    def blocks(self, texts: pa.Array) -> Iterator[tuple[int, dict[str, np.ndarray], pa.Array]]:
        """Per block: its first row, the counts and verdicts of its texts, and the texts without failing lines."""
        for b in self.reader.blocks(texts):
            size = np.diff(b.first)
            close = np.flatnonzero(b.data == 10)
            open_ = np.concatenate(([0], close[:-1] + 1))
            text = np.searchsorted(b.offsets, open_, side="right") - 1
            words = np.searchsorted(b.start, close) - np.searchsorted(b.start, open_)
            fails = self.failing(b, open_, words)
            per_text = lambda table: np.add.reduceat(table[b.data], b.offsets[:-1], dtype=np.int64)
            lost = np.bincount(text, words * fails, b.texts).astype(np.int64)
            out = {"n_words": size, "word_chars": per_text(self.opens), "n_symbols": per_text(self.symbol), "n_dup_lines": self.repeated_lines(b, open_, close, text, words), "n_repeat_words": self.repeated_words(b), "n_lost_words": lost}
            out["base_failed"] = (size < self.rules.least_words) | (100 * out["n_repeat_words"] > 100 * self.rules.repeated * size)
            out["kept"] = ~out["base_failed"] & (lost <= self.rules.lost * size)
            yield b.row, out, self.cleaned(b, open_, close, text, fails)

    def failing(self, b: Block, open_: np.ndarray, words: np.ndarray) -> np.ndarray:
        of_line = lambda table: np.add.reduceat(table[b.data], open_, dtype=np.int64)
        fails = (words >= self.rules.short) & ((of_line(self.mark) > self.rules.marks * of_line(self.opens)) | (of_line(self.menu) > self.rules.menu * words))
        lower, stock = b.data.tobytes().lower(), np.zeros(len(open_), np.int64)
        for phrase in BOILERPLATE:
            sought, at = phrase.encode(), -1
            while (at := lower.find(sought, at + 1)) >= 0:
                stock[np.searchsorted(open_, at, side="right") - 1] += len(phrase.split())
        return fails | ((stock > 0) & (stock >= self.rules.stock * words))

    def repeated_lines(self, b: Block, open_: np.ndarray, close: np.ndarray, text: np.ndarray, words: np.ndarray) -> np.ndarray:
        full = words > 0
        h = self.reader.hashes_of(b.data, open_[full], close[full])
        _, fresh = np.unique(mixed(h + text[full].astype(np.uint64)), return_index=True)
        return np.bincount(text[full], minlength=b.texts) - np.bincount(text[full][fresh], minlength=b.texts)

    def repeated_words(self, b: Block, n: int = 5) -> np.ndarray:
        """Words in n-word windows that occur twice or more in their text."""
        whole = np.flatnonzero(inside(b.first, n))
        if not len(whole):
            return np.zeros(b.texts, np.int64)
        key = mixed(shingles(self.reader.hashes(b), n)[whole] + b.text_of_word()[whole].astype(np.uint64))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = whole[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]]
        edge = np.zeros(len(b.start) + 1, np.int64)
        np.add.at(edge, again, 1)
        np.add.at(edge, again + n, -1)
        return np.bincount(b.text_of_word()[np.cumsum(edge)[:-1] > 0], minlength=b.texts)

    def cleaned(self, b: Block, open_: np.ndarray, close: np.ndarray, text: np.ndarray, fails: np.ndarray) -> pa.Array:
        keep = np.repeat(~fails, close - open_ + 1)
        left = np.flatnonzero(~fails)
        final = left[np.concatenate((text[left][1:] != text[left][:-1], [True]))] if len(left) else left
        keep[close[final]] = False
        offsets = np.concatenate(([0], np.cumsum(np.add.reduceat(keep, b.offsets[:-1], dtype=np.int64))))
        return pa.Array.from_buffers(pa.string(), b.texts, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(b.data[keep])])


def line_quality(docs: DataFrame, rules: LineRules | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts and verdicts for every row of ``docs``: id, ``COUNTS``, ``base_failed``, ``kept``.

    A null or empty text has no words and is not kept.  Repeated rows are
    judged each on their own.
    """
    rules = rules or LineRules()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = LineJudge(rules)
        for batch in batches:
            for row, found, _ in judge.blocks(batch.column(1)):
                names = [*COUNTS, "base_failed", "kept"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(found["kept"])), *(pa.array(found[n]) for n in names)], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, {columns}, base_failed boolean, kept boolean").withColumnRenamed("id", id_col)


def cleaned_documents(docs: DataFrame, rules: LineRules | None = None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, all columns as they were, the text without its failing lines."""
    rules = rules or LineRules()
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = LineJudge(rules)
        for batch in batches:
            for row, found, texts in judge.blocks(batch.column(place)):
                part = batch.slice(row, len(texts))
                yield part.set_column(place, text_col, texts).filter(pa.array(found["kept"]))

    return docs.mapInArrow(run, docs.schema)
