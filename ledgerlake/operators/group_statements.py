"""Statements of all entities together, with the year before beside each year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL
from ledgerlake.operators.statements import with_derived

LABELS = ["financial_statement", "category", "sub_category", "grouping_label"]


def group_statements(ctb: DataFrame, figures: DataFrame) -> DataFrame:
    """Amounts summed over entities per fiscal year and statement label.

    ``ctb`` is the classified trial balance, ``figures`` the statement totals
    per entity and year, whose net profit becomes a line of equity.  Accounts
    without placement stay out; nothing is eliminated between entities.  The
    first year has no year before, so ``prior_amount`` and ``change`` are null.
    """
    category = F.coalesce("bs_category", "pl_category")
    sign = F.when(category.isin("Revenue", "Liabilities", "Equity"), -1).otherwise(1)
    placed = ctb.where("rule_no is not null").select(
        "entity_id", "fiscal_year", "financial_statement", category.alias("category"),
        F.coalesce("bs_sub_category", "pl_sub_category").alias("sub_category"), "grouping_label", (F.col("cb") * sign).alias("amount"))
    result = with_derived(figures).select(
        "entity_id", "fiscal_year", F.lit("BS").alias("financial_statement"), F.lit("Equity").alias("category"),
        F.lit("Current Year Result").alias("sub_category"), F.lit("Current Year Result").alias("grouping_label"),
        F.col("net_profit").alias("amount"))
    own = placed.unionByName(result).groupBy("entity_id", "fiscal_year", *LABELS).agg(F.sum("amount").alias("amount"))
    yearly = own.groupBy("fiscal_year", *LABELS).agg(
        F.sum("amount").cast(TOTAL).alias("amount"), F.count(F.when(F.col("amount") != 0, 1)).alias("entities"))
    years = figures.agg(F.min("fiscal_year").alias("first_year"), F.max("fiscal_year").alias("last_year"))
    # Each yearly amount counts for its own year and as the prior amount of the next.
    sides = yearly.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).select(
        (F.col("fiscal_year") + F.col("later")).cast("int").alias("fiscal_year"), *LABELS,
        F.when(F.col("later") == 0, F.col("amount")).alias("now"), F.when(F.col("later") == 1, F.col("amount")).alias("before"),
        F.when(F.col("later") == 0, F.col("entities")).alias("entities"))
    zero = F.lit(0).cast(TOTAL)
    merged = sides.groupBy("fiscal_year", *LABELS).agg(
        F.coalesce(F.sum("now"), zero).cast(TOTAL).alias("amount"), F.coalesce(F.sum("before"), zero).cast(TOTAL).alias("before"),
        F.coalesce(F.sum("entities"), F.lit(0)).cast("bigint").alias("entities"))
    prior = F.when(F.col("fiscal_year") > F.col("first_year"), F.col("before"))
    return merged.join(F.broadcast(years), F.col("fiscal_year") <= F.col("last_year")).select(
        "fiscal_year", *LABELS, "amount", prior.alias("prior_amount"), (F.col("amount") - prior).cast(TOTAL).alias("change"), "entities")
