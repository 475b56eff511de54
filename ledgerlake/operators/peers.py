"""Places each entity's ratios among those of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.numbering import numbered


def peer_positions(ratios: DataFrame, path: str) -> DataFrame:
    """``entity_id, fiscal_year, ratio, value, peers, median, position`` for every ratio that is not 0.

    ``position`` runs from 0 for the lowest to 1 for the highest; equal values (to
    six decimals) share the middle of their places.  All values are put in one
    order (written to ``path``), so no year's or ratio's entities have to fit in a
    task.
    """
    keys = ["entity_id", "fiscal_year"]
    group = ["fiscal_year", "ratio"]
    values = ratios.unpivot(keys, [c for c in ratios.columns if c not in keys], "ratio", "value").where("value <> 0")
    placed = numbered(values, [F.col(c) for c in (*group, "value")], "place", path).withColumn("rounded", F.round("value", 6))
    groups = placed.groupBy(*group).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("peers"))
    middle = (F.col("place") - F.col("first")).isin(F.floor((F.col("peers") - 1) / 2), F.floor(F.col("peers") / 2))
    medians = placed.join(groups, group).where(middle).groupBy(*group, "first", "peers").agg(F.avg("value").alias("median"))
    equal = placed.groupBy(*group, "rounded").agg(F.min("place").alias("lowest"), F.count(F.lit(1)).alias("same"))
    position = (F.col("lowest") - F.col("first") + (F.col("same") - 1) / 2) / F.nullif(F.col("peers") - 1, F.lit(0))
    return placed.join(equal, [*group, "rounded"]).join(medians, group).select(*keys, "ratio", "value", "peers", "median", position.alias("position"))
