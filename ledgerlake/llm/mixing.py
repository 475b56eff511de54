"""Mixes documents of several sources to target weights.

The mix's size is shared out by weight.  A source cannot give more than a
maximum number of epochs of its text, so shares above that are clamped and the
excess goes to the other sources by weight, until no share is too large.  A
source's share is then taken as whole repetitions of all its documents and one
more repetition of some: documents in a seeded order until the share is full,
the last of them in part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import written
from ledgerlake.llm.words import WordReader

#: Documents of a source are dealt into so many buckets by their place in the seeded order.
BUCKETS = 1024


def document_sizes(docs: DataFrame, seed: int = 0, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, source, size, place``: number of words (null text: none) and place in the seeded order."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(lower=False)
        for batch in batches:
            size = np.concatenate([np.zeros(0, np.int64), *(np.diff(b.first) for b in reader.blocks(batch.column(3)))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(size, pa.int64())], ["id", "source", "place", "size"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("place"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, source string, place long, size long")


def water_filled(sources: DataFrame, total: float, epochs: float) -> DataFrame:
    """``sources(source, weight, source_size)`` with column ``target``.

    Targets are proportional to the weights and add up to ``total``, but none is
    above ``epochs`` times its source's size.  Where all are full, they stay
    below ``total``.  Each round clamps every source that is full at the present
    level; only sums leave Spark.
    """
    exact = lambda c: F.coalesce(F.sum(c.cast("decimal(38,9)")), F.lit(0))  # the same in any order of rows
    full, weight, level, clamped = F.col("source_size") * F.lit(float(epochs)), F.col("weight").cast("double"), 0.0, None
    while True:
        is_full = full <= weight * F.lit(level)
        state = sources.agg(exact(F.when(is_full, full)).alias("held"), exact(F.when(~is_full, weight)).alias("open"), F.count_if(is_full).alias("n")).first()
        if not state["open"]:
            return sources.withColumn("target", full)
        if state["n"] == clamped:
            return sources.withColumn("target", F.when(is_full, full).otherwise(weight * F.lit(level)))
        clamped, level = state["n"], (total - float(state["held"])) / float(state["open"])


def take(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` (see ``document_sizes``) with ``source_size``, ``target`` and ``taken``, the words that the mix takes of each document.

    ``targets`` has one row a source; a null source is one of its own.  All of a
    source's documents together give its target, rounded to whole words.
    """
    bucket = F.expr(f"cast(pmod(place, {BUCKETS}) as int)")
    words = F.greatest(F.col("source_size"), F.lit(1))
    plan = targets.select(F.col("source").alias("of"), "source_size", "target", F.round("target").cast("long").alias("due"))
    plan = plan.withColumn("times", F.expr("due div greatest(source_size, 1)")).withColumn("rest", F.col("due") - F.col("times") * words)
    same = F.col("source").eqNullSafe(F.col("of"))
    # The bucket in which a source's share is full: at most BUCKETS rows a source are put in order.
    held = sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    held = held.withColumn("before", F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size"))
    edge = held.join(plan.select("of", "rest"), same).where("before <= rest and rest < before + size").select("of", F.col("bucket").alias("last"), (F.col("rest") - F.col("before")).alias("left"))
    plan = written(plan.alias("p").join(edge.alias("e"), F.col("p.of").eqNullSafe(F.col("e.of")), "left").select("p.*", "last", "left"))
    rows = sizes.join(plan, same).withColumn("bucket", bucket)
    more = F.when(F.col("bucket") < F.col("last"), F.col("size")).otherwise(0)
    inner = rows.where("bucket <> last or last is null").withColumn("more", more)
    ordered = Window.partitionBy("source").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = F.col("left") - (F.sum("size").over(ordered) - F.col("size"))
    last = rows.where("bucket = last").withColumn("more", F.least(F.col("size"), F.greatest(cut, F.lit(0))))
    return inner.unionByName(last).select("id", "source", "size", "source_size", "target", (F.col("times") * F.col("size") + F.col("more")).alias("taken"))
