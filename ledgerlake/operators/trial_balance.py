"""Trial balances derived from postings and opening balances.

The ledger is aggregated exactly once, to one row per (entity, code, year
bucket), with map-side partial aggregation; every later step (opening
roll-forward, closing of prior-year results into retained earnings, closing
balances) works on that small frame, never on posting lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, code_key, is_income_code, nz

RETAINED_EARNINGS = "3100"
DEFAULT_YEARS = (2024, 2025)


def _year_buckets(lines: DataFrame, first: int, last: int) -> DataFrame:
    """Postings summed per (entity, code, bucket): bucket = calendar year,
    clamped so that everything before ``first`` shares one bucket; lines after
    ``last`` are dropped.  Blank codes and null dates are left out."""
    code = code_key("account_code")
    yr = F.year("date")
    return (
        lines.where(F.col("date").isNotNull() & (F.col("date") < F.lit(dt.date(last + 1, 1, 1))) & (code != ""))
        .select(
            "entity_id",
            code.alias("code"),
            F.greatest(yr, F.lit(first - 1)).alias("bucket"),
            nz("debit").alias("dr"),
            nz("credit").alias("cr"),
        )
        .groupBy("entity_id", "code", "bucket")
        .agg(F.sum("dr").alias("dr"), F.sum("cr").alias("cr"), F.count(F.lit(1)).alias("n"))
    )


def trial_balance(ledger: DataFrame, opening: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Trial balance per (entity_id, fiscal_year, code).

    opening_net for year Y = opening balances + lines dated before Y, where
    amounts on income accounts (4000-6999) count for retained earnings 3100.
    """
    years = sorted(int(y) for y in years)
    first, last = years[0], years[-1]
    buckets = _year_buckets(ledger, first, last)
    ob = (
        opening.where(code_key("account_code") != "")
        .select(
            "entity_id",
            code_key("account_code").alias("code"),
            (nz("opening_debit") - nz("opening_credit")).alias("net"),
        )
        .groupBy("entity_id", "code")
        .agg(F.sum("net").alias("net"), F.count(F.lit(1)).alias("n"))
    )
    years_arr = F.array(*[F.lit(y) for y in years])
    # Each bucket row contributes to every fiscal year: as period activity when
    # its year is Y, as opening (income closed to 3100) when it is earlier.
    from_lines = (
        buckets.select("*", F.explode(years_arr).alias("fiscal_year"))
        .where(F.col("bucket") <= F.col("fiscal_year"))
        .select(
            "entity_id",
            "fiscal_year",
            F.when(
                (F.col("bucket") < F.col("fiscal_year")) & is_income_code("code"), F.lit(RETAINED_EARNINGS)
            )
            .otherwise(F.col("code"))
            .alias("code"),
            F.when(F.col("bucket") < F.col("fiscal_year"), F.col("dr") - F.col("cr")).alias("open_net"),
            F.when(F.col("bucket") == F.col("fiscal_year"), F.col("dr")).alias("pdr"),
            F.when(F.col("bucket") == F.col("fiscal_year"), F.col("cr")).alias("pcr"),
            F.when(F.col("bucket") == F.col("fiscal_year"), F.col("n")).alias("period_lines"),
            F.when(F.col("bucket") < F.col("fiscal_year"), F.col("n")).alias("earlier_rows"),
        )
    )
    from_opening = ob.select(
        "entity_id",
        F.explode(years_arr).alias("fiscal_year"),
        F.when(is_income_code("code"), F.lit(RETAINED_EARNINGS)).otherwise(F.col("code")).alias("code"),
        F.col("net").alias("open_net"),
        F.lit(None).cast(TOTAL).alias("pdr"),
        F.lit(None).cast(TOTAL).alias("pcr"),
        F.lit(None).cast("bigint").alias("period_lines"),
        F.col("n").alias("earlier_rows"),
    )
    agg = (
        from_lines.unionByName(from_opening)
        .groupBy("entity_id", "fiscal_year", "code")
        .agg(
            F.coalesce(F.sum("open_net"), F.lit(0)).cast(TOTAL).alias("opening_net"),
            F.coalesce(F.sum("pdr"), F.lit(0)).cast(TOTAL).alias("period_debit"),
            F.coalesce(F.sum("pcr"), F.lit(0)).cast(TOTAL).alias("period_credit"),
            F.coalesce(F.sum("period_lines"), F.lit(0)).alias("period_lines"),
            F.coalesce(F.sum("earlier_rows"), F.lit(0)).alias("earlier_rows"),
        )
        .where(
            (F.col("period_lines") > 0)
            | (F.col("opening_net") != 0)
            | (~is_income_code("code") & (F.col("earlier_rows") > 0))
        )
    )
    closing = (F.col("opening_net") + F.col("period_debit") - F.col("period_credit")).cast(TOTAL)
    zero = F.lit(0).cast(TOTAL)
    return agg.select(
        "entity_id",
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "code",
        F.greatest(F.col("opening_net"), zero).cast(TOTAL).alias("opening_debit"),
        F.greatest(-F.col("opening_net"), zero).cast(TOTAL).alias("opening_credit"),
        "period_debit",
        "period_credit",
        F.greatest(closing, zero).cast(TOTAL).alias("closing_debit"),
        F.greatest(-closing, zero).cast(TOTAL).alias("closing_credit"),
    )


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per (entity_id, code): total debit, total credit, lines and net.

    All lines count, whatever the date; blank codes form the group ''."""
    return (
        ledger.select("entity_id", code_key("account_code").alias("code"), nz("debit").alias("dr"), nz("credit").alias("cr"))
        .groupBy("entity_id", "code")
        .agg(
            F.sum("dr").cast(TOTAL).alias("total_debit"),
            F.sum("cr").cast(TOTAL).alias("total_credit"),
            F.count(F.lit(1)).alias("lines"),
        )
        .withColumn("net", (F.col("total_debit") - F.col("total_credit")).cast(TOTAL))
    )


def tb_totals(tb: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Opening, period and closing debit/credit totals per entity-year."""
    sums = tb.groupBy("entity_id", "fiscal_year").agg(
        *[F.sum(f"{stage}_{side}").cast(TOTAL).alias(f"{stage}_{side}")
          for stage in ("opening", "period", "closing") for side in ("debit", "credit")]
    )
    stacked = sums.select(
        "entity_id",
        "fiscal_year",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(stage).alias("stage"), F.col(f"{stage}_debit").alias("debit"), F.col(f"{stage}_credit").alias("credit"))
                    for stage in ("opening", "period", "closing")
                ]
            )
        ).alias("s"),
    ).select("entity_id", "fiscal_year", "s.stage", "s.debit", "s.credit")
    diff = (F.col("debit") - F.col("credit")).cast(TOTAL)
    return stacked.select(
        "entity_id", "fiscal_year", "stage", "debit", "credit", diff.alias("difference"),
        (F.abs(diff) <= F.lit(tolerance)).alias("balanced"),
    )


def month_end_balances(ledger: DataFrame, opening: DataFrame, first_month: str = "2024-01-01",
                       last_month: str = "2025-12-01") -> DataFrame:
    """Month-end closing balance per (entity_id, code, month) over the span.

    Lines are summed per month first; the running balance is a window over
    that aggregate (at most one row per account-month), never over lines.
    """
    code = code_key("account_code")
    start = F.to_date(F.lit(first_month))
    end = F.to_date(F.lit(last_month))
    month = F.trunc("date", "month")
    monthly = (
        ledger.where(F.col("date").isNotNull() & (F.col("date") < F.add_months(end, 1)) & (code != ""))
        .select(
            "entity_id",
            code.alias("code"),
            F.when(month < start, F.lit(None).cast("date")).otherwise(month).alias("month"),
            (nz("debit") - nz("credit")).alias("net"),
        )
        .groupBy("entity_id", "code", "month")
        .agg(F.sum("net").alias("net"))
    )
    ob = opening.where(code_key("account_code") != "").select(
        "entity_id", code_key("account_code").alias("code"), F.lit(None).cast("date").alias("month"),
        (nz("opening_debit") - nz("opening_credit")).alias("net"),
    ).groupBy("entity_id", "code", "month").agg(F.sum("net").alias("net"))
    parts = monthly.unionByName(ob)
    # Per account: balance brought forward into the span and its first month.
    accounts = parts.groupBy("entity_id", "code").agg(
        F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("net"))), F.lit(0)).alias("brought_forward"),
        # Brought-forward rows (opening or earlier lines) start the account
        # at the first month of the span.
        F.when(F.count(F.when(F.col("month").isNull(), 1)) > 0, start).otherwise(F.min("month")).alias("first_month"),
    )
    spine = accounts.select(
        "entity_id", "code", "brought_forward",
        F.explode(F.sequence(F.col("first_month"), end, F.expr("interval 1 month"))).alias("month"),
    )
    moves = monthly.where(F.col("month").isNotNull())
    from pyspark.sql import Window as W

    w = W.partitionBy("entity_id", "code").orderBy("month").rowsBetween(W.unboundedPreceding, 0)
    joined = spine.join(moves, ["entity_id", "code", "month"], "left")
    movement = F.coalesce(F.col("net"), F.lit(0)).cast(TOTAL)
    return joined.select(
        "entity_id", "code", "month", movement.alias("movement"),
        (F.col("brought_forward") + F.sum(movement).over(w)).cast(TOTAL).alias("closing"),
    )
