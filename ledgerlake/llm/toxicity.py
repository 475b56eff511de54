"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

The classifiers are linear over the words that a text holds and their stems,
the first six and eight bytes of longer words.  They are trained by non-negative positive-unlabelled learning: the unlabelled texts stand for
the whole mixture, and the share of toxic texts among them, the class prior,
corrects the estimate of the negative risk, which is never let below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import WordReader

#: Words and stems are hashed to so many features.
FEATURES = 1 << 18
#: Bytes of a stem.
STEMS = (6, 8)


@dataclass(frozen=True)
class Training:
    """Bounds and settings of training.

    Each of ``members`` classifiers sees the same toxic texts, up to
    ``positive``, and up to about ``unlabelled`` others of its own.  A feature
    counts if at least ``least_texts`` of them hold it.
    """

    members: int = 2
    positive: int = 2000
    unlabelled: int = 4000
    least_texts: int = 20
    steps: int = 200
    rate: float = 0.1
    decay: float = 3e-3


def words_held(reader: WordReader, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, the distinct features of each text, and the texts' offsets in them."""
    for b in reader.blocks(texts):
        text, h = [b.text_of_word()], [reader.hashes(b)]
        for size in STEMS:
            long = np.flatnonzero(b.end - b.start > size)
            text.append(text[0][long])
            h.append(reader.hashes_of(b.data, b.start[long], b.start[long] + size) + np.uint64(size))
        key = np.unique(np.concatenate(text) * FEATURES + (np.concatenate(h) & np.uint64(FEATURES - 1)).astype(np.int64))
        yield b.row, key % FEATURES, np.searchsorted(key, np.arange(b.texts + 1) * FEATURES)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[offsets[1:]] - total[offsets[:-1]]


def fit(features: np.ndarray, offsets: np.ndarray, positive: np.ndarray, prior: float, how: Training) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk with the logistic loss, by Adam."""
    held = np.bincount(features, minlength=FEATURES) >= how.least_texts
    keep = held[features]
    offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
    used, column = np.unique(features[keep], return_inverse=True)
    text = np.repeat(np.arange(len(positive)), np.diff(offsets))
    w = np.zeros(len(used) + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    p, u = positive / positive.sum(), ~positive / (~positive).sum()
    for step in range(1, how.steps + 1):
        z = sums(w[:-1][column], offsets) + w[-1]
        toxic = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_negative = np.logaddexp(0, z)
        # Slopes of the loss: toxic - 1 where a text counts as toxic, toxic where it counts as clean.
        slope = prior * p * (toxic - 1)
        if (u - prior * p) @ as_negative > 0:
            slope += (u - prior * p) * toxic
        g = np.append(np.bincount(column, slope[text], len(used)), slope.sum())
        g[:-1] += how.decay * w[:-1]
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= how.rate * (1 - step / (how.steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    # With few examples the scores of new toxic texts stay low: at least the prior's share of the unlabelled is to reach 0.5,
    # less what chance may take from it in a sample of this size.
    z = sums(w[:-1][column], offsets) + w[-1]
    share = max(0.0, prior - 2 * np.sqrt(prior * (1 - prior) / (~positive).sum()))
    w[-1] -= min(0.0, np.quantile(z[~positive], 1 - share))
    weights = np.zeros(FEATURES)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def train(docs: DataFrame, labels: DataFrame, how: Training | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Mean weights of the classifiers, the bias last.

    ``labels`` names confirmed toxic rows of ``docs`` (``label_col`` = 1); the
    class prior is their share of the labelled rows.  The samples are the rows
    with the smallest hashes of their ids, so they are bounded and repeatable.
    Where no labelled row is toxic, or every one is, the weights are zero and the
    bias says so.
    """
    how = how or Training()
    spark = docs.sparkSession
    marked = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("toxic"))
    counted = marked.agg(F.count("*").alias("n"), F.sum(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")).first()
    if not counted.toxic:
        return np.append(np.zeros(FEATURES), -20.0)
    if counted.toxic == counted.n:
        return np.append(np.zeros(FEATURES), 20.0)
    prior = counted.toxic / counted.n
    order = F.xxhash64(id_col, F.lit("sample"))
    toxic = marked.where("toxic = 1").select(id_col).orderBy(order).limit(how.positive).withColumn("positive", F.lit(True))
    other = docs.select(id_col).where(F.col(id_col).isNotNull()).orderBy(order).limit(how.members * how.unlabelled).withColumn("positive", F.lit(False))
    # Bounded by the two limits above.
    sample = docs.select(id_col, text_col).join(F.broadcast(written(toxic.union(other))), id_col)
    own = F.array(F.pmod(F.xxhash64(id_col, F.lit("member")), F.lit(how.members)))
    everywhere = F.array(*(F.lit(i).cast("long") for i in range(how.members)))
    sample = sample.withColumn("member", F.when(F.col("positive"), everywhere).otherwise(own))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(letters_only=True)
        for batch in batches:
            for row, features, offsets in words_held(reader, batch.column(0)):
                part = batch.slice(row, len(offsets) - 1)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(features.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), lists], ["member", "positive", "features"])

    def learn(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists, positive = table["features"].combine_chunks(), table["positive"].to_numpy()
        if positive.all() or not positive.any():
            return pa.table({"feature": pa.array([], pa.int32()), "weight": pa.array([], pa.float64())})
        offsets = np.asarray(lists.offsets).astype(np.int64)
        weights, bias = fit(np.asarray(lists.values)[offsets[0] : offsets[-1]].astype(np.int64), offsets - offsets[0], positive, prior, how)
        used = np.flatnonzero(weights)
        return pa.table({"feature": pa.array(np.append(used, FEATURES), pa.int32()), "weight": np.append(weights[used], bias)})

    held = sample.select(text_col, "member", "positive").mapInArrow(read, "member array<long>, positive boolean, features array<int>").withColumn("member", F.explode("member"))
    found = held.groupBy("member").applyInArrow(learn, "feature int, weight double").toPandas()
    if not len(found):
        return np.append(np.zeros(FEATURES), np.log(prior / (1 - prior)))
    return np.bincount(found.feature, found.weight, FEATURES + 1) / (found.feature == FEATURES).sum()


def toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row, 0 to 1; an empty or null text gets the score of no words at all."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, w = WordReader(letters_only=True), shared.value.astype(np.float64)
        for batch in batches:
            for row, features, offsets in words_held(reader, batch.column(1)):
                z = sums(w[features], offsets) + w[-1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(z)), pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
