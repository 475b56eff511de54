"""Remembered account-category decisions and the reference chart.

Decisions arrive as an append-only stream of rows; the latest decision per
(scope, code) wins.  ``max_by`` over a struct keeps this a single partial
aggregation per key rather than a sort of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import code_key
from ledgerlake.functions.rules import MANUAL_CATEGORIES


def _canonical_category(c):
    m = F.create_map(*[x for cat in MANUAL_CATEGORIES for x in (F.lit(cat.lower()), F.lit(cat))])
    return F.try_element_at(m, F.lower(F.trim(c)))


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Latest decided category per (source_key, code); null source = global."""
    decided = decisions.select(
        "source_key", code_key("account_code").alias("code"),
        _canonical_category(F.col("category")).alias("category"),
        "account_name", "confirmed_at", "decision_id",
    ).where(F.col("category").isNotNull())
    best = decided.groupBy("source_key", "code").agg(
        F.max_by(F.struct("category", "account_name", "confirmed_at", "decision_id"),
                 F.struct("confirmed_at", "decision_id")).alias("d")
    )
    return best.select("source_key", "code", "d.category", "d.account_name", "d.confirmed_at", "d.decision_id")


def reference_codes(reference: DataFrame) -> DataFrame:
    """Reference chart, one row per normalised code with its category
    (bs_category, else pl_category; smallest when a code is listed twice)."""
    return (
        reference.select(code_key("account_code").alias("code"),
                         F.coalesce("bs_category", "pl_category").alias("category"))
        .where(F.col("code") != "")
        .groupBy("code").agg(F.min("category").alias("category"))
    )


def known_codes(reference: DataFrame, decisions: DataFrame) -> DataFrame:
    ref = reference_codes(reference).select("code", F.lit(True).alias("in_reference"))
    latest = latest_decisions(decisions).where(F.col("code") != "")
    scopes = latest.groupBy("code").agg(
        F.bool_or(F.col("source_key").isNotNull()).alias("in_source"),
        F.bool_or(F.col("source_key").isNull()).alias("in_global"),
    )
    j = ref.join(scopes, "code", "full")
    return j.select(
        "code",
        F.coalesce("in_reference", F.lit(False)).alias("in_reference"),
        F.coalesce("in_source", F.lit(False)).alias("in_source"),
        F.coalesce("in_global", F.lit(False)).alias("in_global"),
    )


def remembered(codes: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach the remembered category to (source_key, code) rows: the
    source-scoped decision first, else the global one."""
    src = latest.where(F.col("source_key").isNotNull()).select(
        "source_key", "code", F.col("category").alias("src_category"))
    glob = latest.where(F.col("source_key").isNull()).select("code", F.col("category").alias("global_category"))
    return (
        codes.join(src, ["source_key", "code"], "left")
        .join(glob, "code", "left")
        .withColumn("remembered", F.coalesce("src_category", "global_category"))
        .drop("src_category", "global_category")
    )
