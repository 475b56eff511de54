"""Coverage checks between postings, opening balances and the chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import code_key


def orphan_codes(ledger: DataFrame, opening: DataFrame, chart: DataFrame) -> DataFrame:
    """Codes an entity posts to or holds opening balances on that its chart
    lacks, with the number of rows using them."""
    used = (
        ledger.select("entity_id", code_key("account_code").alias("code"), F.lit("ledger").alias("origin"))
        .unionByName(opening.select("entity_id", code_key("account_code").alias("code"), F.lit("opening").alias("origin")))
        .where(F.col("code") != "")
        .groupBy("entity_id", "code", "origin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    charted = chart.select("entity_id", code_key("account_code").alias("code")).where(F.col("code") != "").distinct()
    return used.join(charted, ["entity_id", "code"], "left_anti").select("entity_id", "code", "origin", "rows")
