"""Reports on single accounts: their postings with balances, their place in the statements, and late changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, code_key, nz
from ledgerlake.operators.trial_balance import DEFAULT_YEARS

ACCOUNT = ["entity_id", "code"]
#: What makes two ledger lines the same posting, sent again.
POSTING = ["entity_id", "txn_no", "voucher_no", "date", "account_code", "debit", "credit", "narration"]


def dated_lines(ledger: DataFrame) -> DataFrame:
    """Ledger lines with a date and a code: ``code``, first day of the ``month``, and ``net``."""
    lines = ledger.where("date is not null").withColumn("code", code_key("account_code")).where("code <> ''")
    return lines.withColumn("month", F.trunc("date", "month")).withColumn("net", (nz("debit") - nz("credit")).cast(TOTAL))


def general_ledger(ledger: DataFrame, opening: DataFrame, names: DataFrame) -> DataFrame:
    """Every account's opening balance (line 0) and postings by date, each with the balance after it.

    Months are summed first and carry their starting balance and line number, so
    a busy account is put in order month by month, not in one piece.
    """
    lines = dated_lines(ledger)
    opened = opening.withColumn("code", code_key("account_code")).where("code <> ''").groupBy(*ACCOUNT).agg(
        F.sum(nz("opening_debit") - nz("opening_credit")).cast(TOTAL).alias("opening"))
    months = lines.groupBy(*ACCOUNT, "month").agg(F.sum("net").alias("moved"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy(*ACCOUNT).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    months = months.join(opened, ACCOUNT, "left").select(
        *ACCOUNT, "month", (F.coalesce("opening", F.lit(0)) + earlier("moved")).alias("start"), earlier("lines").alias("first"))
    order = Window.partitionBy(*ACCOUNT, "month").orderBy("date", "row_id")
    posted = lines.join(months, [*ACCOUNT, "month"]).select(
        *ACCOUNT, (F.col("first") + F.row_number().over(order)).alias("line_no"), "row_id", "date", "voucher_no", "narration",
        nz("debit").cast(TOTAL).alias("debit"), nz("credit").cast(TOTAL).alias("credit"),
        (F.col("start") + F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, 0))).cast(TOTAL).alias("balance"))
    zero = F.lit(0).cast(TOTAL)
    accounts = months.select(*ACCOUNT).union(opened.select(*ACCOUNT)).distinct().join(opened, ACCOUNT, "left")
    first = accounts.select(*ACCOUNT, F.lit(0).cast("bigint").alias("line_no"), zero.alias("debit"), zero.alias("credit"), F.coalesce("opening", zero).alias("balance"))
    rows = posted.unionByName(first, allowMissingColumns=True).join(names, ACCOUNT, "left")
    return rows.select(*ACCOUNT, "line_no", "row_id", "date", F.coalesce("account_name", F.lit("")).alias("account_name"), "voucher_no", "narration", "debit", "credit", "balance")


def lead_schedules(tb: DataFrame, classified: DataFrame, names: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Accounts of every statement line with the closing balance of the year before beside them.

    Accounts of the year before stay listed, at zero.  The first of the trial
    balance's ``years`` has nothing to compare with.
    """
    net = lambda stage: (F.col(f"{stage}_debit") - F.col(f"{stage}_credit")).cast(TOTAL)
    own = tb.select(*ACCOUNT, "fiscal_year", net("opening").alias("opening"), net("period").alias("movement"), net("closing").alias("closing"))
    before = own.select(*ACCOUNT, (F.col("fiscal_year") + 1).alias("fiscal_year"), F.col("closing").alias("prior_closing"))
    both = own.unionByName(before, allowMissingColumns=True).groupBy(*ACCOUNT, "fiscal_year").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL).alias(c) for c in ("opening", "movement", "closing", "prior_closing")))
    prior = F.when(F.col("fiscal_year") > min(years), F.col("prior_closing"))
    category = lambda part: F.coalesce(f"bs_{part}", f"pl_{part}").alias(part)
    return both.where(F.col("fiscal_year") <= max(years)).join(classified, ACCOUNT, "left").join(names, ACCOUNT, "left").select(
        "entity_id", "fiscal_year", "code", F.coalesce("account_name", F.lit("")).alias("account_name"), "financial_statement", category("category"),
        category("sub_category"), "grouping_label", "opening", "movement", "closing", prior.alias("prior_closing"), (F.col("closing") - prior).cast(TOTAL).alias("change"))


def post_close_changes(ledger: DataFrame, close_days: int) -> DataFrame:
    """Movements of closed months as they were reported and as late lines changed them.

    A month is reported ``close_days`` after its last day.  Copies of a posting
    have one month and account, so they are counted together first.
    """
    late = F.to_date("loaded_at") > F.date_add(F.last_day("date"), close_days)
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("net"))), F.lit(0))
    postings = dated_lines(ledger).withColumn("is_late", late).groupBy(*POSTING, "month", "code").agg(
        total(F.col("is_late")).alias("late"), total(~F.col("is_late")).alias("reported"), F.count_if("is_late").alias("late_lines"),
        F.min_by("is_late", F.struct("loaded_at", "row_id")).cast("int").alias("first_late"))
    months = postings.groupBy("entity_id", "month", "code").agg(
        *(F.sum(c).cast(TOTAL).alias(c) for c in ("reported", "late")), F.sum(F.col("reported") + F.col("late")).cast(TOTAL).alias("current"),
        F.sum("late_lines").alias("late_lines"), F.sum(F.col("late_lines") - F.col("first_late")).alias("resent_lines"))
    return months.where("late_lines > 0")
