"""Numbers the rows of a table in a given order without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` puts the partition above this many bits of row numbers.
ROW_BITS = 33


def numbered(rows: DataFrame, order: list[Column], name: str, path: str) -> DataFrame:
    """``rows`` with column ``name`` counting from 1 in the given order.

    Rows are sorted in range partitions and written to ``path`` (a new folder)
    with their place in their partition; the sizes of the partitions before are
    added when the table is read.  Rows that the order does not tell apart are
    numbered in any order.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id())
    placed.write.parquet(path)
    placed = rows.sparkSession.read.schema(placed.schema).parquet(path).withColumn("_part", F.shiftright(name, ROW_BITS))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row a partition of the write: small enough for one task and for a broadcast.
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    number = F.col(name).bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + F.col("_before") + 1
    return placed.join(F.broadcast(before), "_part").withColumn(name, number).drop("_part", "_before")
