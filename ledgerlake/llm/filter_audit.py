"""How text filters overlap, for every order in which they could be applied.

A document is removed by the first filter in the order that it fails.  Which
one that is follows from a min-plus product: a mask matrix holds 0 where a
combination of failures includes a filter and infinity elsewhere, a position
matrix (the inverse permutations) holds each filter's place in each order, and
the smallest sum over the filters is the step that removes the document.

Documents with the same failures share a row of the mask matrix, so Spark counts
them first; their counts are then scattered over orders and steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import WordReader, mixed

#: Characters that a text may not hold.
SYMBOLS = b"#$%&*|"
#: The filters of ``failures``: short texts, few distinct words, capitals, symbols, copies of an earlier text.
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


class TextTests:
    """Applies the filters that look at one text alone; the result has a bit for each, the first filter lowest."""

    def __init__(self) -> None:
        codes = np.arange(256)
        self.reader = WordReader(lower=False)
        self.capital = (codes >= 65) & (codes < 91)
        self.symbol = np.isin(codes, list(SYMBOLS))
        self.opens = (codes & 0xC0) != 0x80

    def failures(self, texts: pa.Array) -> np.ndarray:
        found = [np.zeros(0, np.int32)]
        for b in self.reader.blocks(texts):
            per_text = lambda table, b=b: np.add.reduceat(table[b.data], b.offsets[:-1], dtype=np.int64)
            words, text = np.diff(b.first), b.text_of_word()
            _, fresh = np.unique(mixed(self.reader.hashes(b) + text.astype(np.uint64)), return_index=True)
            distinct = np.bincount(text[fresh], minlength=b.texts)
            tests = (words < 200, 100 * distinct < 50 * words, 100 * per_text(self.capital) > 2 * (per_text(self.opens) - 1), per_text(self.symbol) > 0)
            found.append(sum(t.astype(np.int32) << k for k, t in enumerate(tests)))
        return np.concatenate(found)


def failures(docs: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, part, fails`` for every row: the bits of the ``FILTERS`` that it fails.

    A null text counts as empty, a null part as the empty string.  A row is a
    copy if another one with the same text has a smaller id; rows without an id
    neither are copies nor make any.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = TextTests()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tests.failures(batch.column(3)), pa.int32())], ["id", "part", "digest", "fails"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    rows = written(rows.mapInArrow(run, f"id {kind}, part string, digest binary, fails int"))
    # Joined by id and text: the many copies of one text do not meet in one task.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).where("id is not null").withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["id", "digest"], "left").select("id", "part", F.when(copy, F.col("fails") + 16).otherwise(F.col("fails")).alias("fails"))


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All orders, each filter's position in them (from 1), and the step that removes each combination of failures.

    A combination without failures gets a step beyond the last.
    """
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1) + 1
    mask = np.where(np.arange(1 << filters)[:, None] >> np.arange(filters) & 1, 0, filters + 1)
    step = (mask[:, None, :] + position[None, :, :]).min(axis=2)
    return orders, position, np.minimum(step, filters + 1)


def interactions(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with long ``COUNTS`` of the part's documents.

    ``rows`` has ``part``, ``fails`` (a bit for each filter, the first lowest), and
    booleans ``good`` and ``toxic``.  An empty table has no parts.
    """
    if len(filters) > 7:
        raise ValueError("the orders of more than seven filters are too many to list")
    count = lambda c: F.sum(F.coalesce(F.col(c), F.lit(False)).cast("long")).alias(c)
    alike = rows.groupBy("part", "fails").agg(F.count("*").alias("n"), count("good"), count("toxic"))
    # At most one entry for each combination of failures.
    parts = alike.groupBy("part").agg(*(F.collect_list(c).alias(c) for c in ("fails", "n", "good", "toxic")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(filters)
        orders, position, step = removal_steps(k)
        names = np.array(["".join(filters[f] for f in order) for order in orders]).repeat(k)
        order = np.arange(len(orders))
        for batch in batches:
            for part in batch.to_pylist():
                fails = np.array(part["fails"])
                n, good, toxic = (np.array(part[c], np.int64) for c in ("n", "good", "toxic"))
                at = step[fails]
                removed, redundant, good_lost, toxic_lost = (np.zeros((len(orders), k + 2), np.int64) for _ in range(4))
                for target, weight in ((removed, n), (good_lost, good), (toxic_lost, toxic)):
                    np.add.at(target, (order, at), weight[:, None])
                unique, shapley = np.zeros(k, np.int64), np.zeros(k, np.int64)
                for f in range(k):
                    late = (fails >> f & 1).astype(bool)[:, None] & (at < position[:, f])
                    redundant[order, position[:, f]] = n @ late
                    unique[f] = n[fails == 1 << f].sum()
                    shapley[f] = removed[order, position[:, f]].sum()
                kept = n.sum() - np.cumsum(removed, axis=1)
                tables = [x[:, 1 : k + 1] for x in (kept, removed, redundant)] + [unique[orders]] + [x[:, 1 : k + 1] for x in (good_lost, toxic_lost)] + [shapley[orders]]
                columns = [pa.array([part["part"]] * len(names)), pa.array(names), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders)))]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(np.ascontiguousarray(t).ravel()) for t in tables)], ["part", "filter_order", "step", *COUNTS])

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audit(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``interactions`` of the text filters on ``docs``, with ``labels`` (id, quality, toxic) to count what is lost.

    Of several labels for one id, any good or toxic one counts; documents
    without a label are neither.
    """
    known = labels.groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return interactions(failures(docs, part_col, id_col, text_col).join(known, "id", "left"))
