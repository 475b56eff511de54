"""Ledger controls: duplicate postings, outliers, round amounts, weekend and
backdated entries, manual journals, unusual account combinations,
unbalanced and dual-sided journals.

Row-level tests are flag expressions over one scan.  Group-level tests
aggregate first (map-side partial aggregation) and join the small result
back, instead of a window over the group: a hot account or key then costs a
partial aggregate per task, not one task holding the whole group.  Joins hash
those few rows, so that the ledger is not sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import null_safe_join

from ledgerlake.functions.columns import TOTAL, code_key, nz
from ledgerlake.operators.ledger import prepared_lines


def duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Lines sharing (entity, date, code, amount, narration) with another line."""
    lines = prepared_lines(ledger)
    keys = ["entity_id", "date", "code", "amount", "narration"]
    groups = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return null_safe_join(lines, groups, keys).select(
        "row_id", "entity_id", "txn_no", "date", "code", "amount", "narration", "copies"
    )


def account_stats(lines: DataFrame) -> DataFrame:
    """n, mean and sample standard deviation of amount per (entity, code)."""
    return lines.groupBy("entity_id", "code").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("amount").cast("double")).alias("mean"),
        F.stddev_samp(F.col("amount").cast("double")).alias("std"),
    )


def account_zscores(ledger: DataFrame) -> DataFrame:
    """Every line's z-score of amount within its entity and account."""
    # Made before the join, so that callers who need z only do not send decimals between tasks.
    lines = prepared_lines(ledger).withColumn("x", F.col("amount").cast("double"))
    stats = account_stats(lines.where(F.col("code") != ""))
    joined = lines.join(stats.hint("shuffle_hash"), ["entity_id", "code"], "left")
    ok = (F.col("n") >= 3) & (F.col("std") > 0) & (F.col("code") != "")
    z = F.when(ok, (F.col("x") - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))
    return joined.select("row_id", "entity_id", "code", "amount", z.alias("z"))


def outlier_flag(k: float = 2.5) -> Column:
    """For lines joined with their ``account_stats``."""
    return (F.col("n") >= 3) & (F.col("std") > 0) & (F.col("amount").cast("double") > F.col("mean") + k * F.col("std"))


def statistical_outliers(ledger: DataFrame, k: float = 2.5) -> DataFrame:
    """Lines whose amount exceeds the account mean by more than k sample std."""
    lines = prepared_lines(ledger).where(F.col("code") != "")
    stats = account_stats(lines).where((F.col("n") >= 3) & (F.col("std") > 0))
    joined = lines.join(stats.hint("shuffle_hash"), ["entity_id", "code"])
    amt = F.col("amount").cast("double")
    return joined.where(outlier_flag(k)).select(
        "row_id", "entity_id", "code", "amount", "mean", "std", ((amt - F.col("mean")) / F.col("std")).alias("z")
    )


def round_flag(amount: Column, minimum: int = 10000, step: int = 1000) -> Column:
    return (amount >= minimum) & ((amount % step) == 0)


def round_numbers(ledger: DataFrame) -> DataFrame:
    lines = prepared_lines(ledger)
    return lines.where(round_flag(F.col("amount"))).select("row_id", "entity_id", "txn_no", "date", "amount")


def weekend_name(date: Column) -> Column:
    dow = F.dayofweek(date)
    return F.when(dow == 7, F.lit("Saturday")).when(dow == 1, F.lit("Sunday"))


def weekend_postings(ledger: DataFrame) -> DataFrame:
    return ledger.where(weekend_name(F.col("date")).isNotNull()).select(
        "row_id", "entity_id", "date", weekend_name(F.col("date")).alias("weekday")
    )


def backdated_postings(ledger: DataFrame, lag_days: int = 30) -> DataFrame:
    lag = F.datediff("post_date", "date")
    return ledger.where(F.col("date").isNotNull() & F.col("post_date").isNotNull() & (lag > lag_days)).select(
        "row_id", "entity_id", "date", "post_date", lag.cast("int").alias("lag")
    )


def manual_flag(source: Column) -> Column:
    return F.coalesce(F.lower(F.trim(source)) == "manual", F.lit(False))


def manual_journals(ledger: DataFrame) -> DataFrame:
    return ledger.where(manual_flag(F.col("source"))).select(
        "row_id", "entity_id", "voucher_no", (nz("debit") + nz("credit")).cast(TOTAL).alias("amount")
    )


def unusual_combinations(ledger: DataFrame) -> DataFrame:
    """Vouchers posting to both an expense (5xxx/6xxx) and an equity (3xxx) code."""
    code = code_key("account_code")
    return (
        ledger.where(F.col("voucher_no").isNotNull())
        .groupBy("entity_id", "voucher_no")
        .agg(
            F.bool_or(code.startswith("5") | code.startswith("6")).alias("has_expense"),
            F.bool_or(code.startswith("3")).alias("has_equity"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(nz("debit")).cast(TOTAL).alias("amount"),
        )
        .where("has_expense AND has_equity")
        .select("entity_id", "voucher_no", "lines", "amount")
    )


def unbalanced_journals(ledger: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Vouchers (null voucher_no as one group per entity) with |Dr - Cr| > tol."""
    agg = ledger.groupBy("entity_id", "voucher_no").agg(
        F.sum(nz("debit")).cast(TOTAL).alias("total_debit"),
        F.sum(nz("credit")).cast(TOTAL).alias("total_credit"),
        F.count(F.lit(1)).alias("lines"),
    )
    diff = (F.col("total_debit") - F.col("total_credit")).cast(TOTAL)
    return agg.where(F.abs(diff) > tolerance).select(
        "entity_id", "voucher_no", "total_debit", "total_credit", diff.alias("difference"), "lines"
    )


def voucher_flags(ledger: DataFrame) -> DataFrame:
    """What ``voucher_tests`` need to know of every voucher, summed up in one pass."""
    code = code_key("account_code")
    return ledger.groupBy("entity_id", "voucher_no").agg(
        F.bool_or(code.startswith("5") | code.startswith("6")).alias("has_expense"),
        F.bool_or(code.startswith("3")).alias("has_equity"),
        F.sum(nz("debit") - nz("credit")).alias("difference"),
    )


def voucher_tests(tolerance: float = 0.01) -> dict[str, Column]:
    """The tests of ``unusual_combinations`` and ``unbalanced_journals`` on ``voucher_flags``, by name."""
    return {
        "unusual_combinations": F.col("voucher_no").isNotNull() & F.col("has_expense") & F.col("has_equity"),
        "unbalanced": F.abs("difference") > tolerance,
    }


def repeated_lines(ledger: DataFrame) -> DataFrame:
    """``row_id`` of the lines that ``duplicate_postings`` lists.

    Lines of an entity are compared by a 128-bit fingerprint of what must be
    equal, so that no narration is sorted or sent between tasks.
    """
    equal = ["date", code_key("account_code"), (nz("debit") + nz("credit")).cast(TOTAL), "narration"]
    lines = ledger.select("row_id", "entity_id", F.xxhash64(*equal).alias("h1"), F.xxhash64(F.lit(1), *equal).alias("h2"))
    keys = ["h1", "h2", "entity_id"]
    return lines.join(lines.groupBy(*keys).count().where("count > 1").hint("shuffle_hash"), keys).select("row_id")


def dual_flag(debit: Column, credit: Column) -> Column:
    return (nz(debit) > 0) & (nz(credit) > 0)


def dual_sided(ledger: DataFrame) -> DataFrame:
    return ledger.where(dual_flag(F.col("debit"), F.col("credit"))).select(
        "row_id", "entity_id", "txn_no", code_key("account_code").alias("code"), "debit", "credit"
    )


def dual_sided_journals(ledger: DataFrame) -> DataFrame:
    """Every line of a transaction holding a dual-sided line, with totals."""
    lines = ledger.select(
        "row_id", "entity_id", "txn_no", code_key("account_code").alias("code"),
        nz("debit").alias("debit"), nz("credit").alias("credit"),
        dual_flag(F.col("debit"), F.col("credit")).alias("dual"),
    )
    txns = (
        lines.groupBy("entity_id", "txn_no")
        .agg(F.bool_or("dual").alias("any_dual"), F.sum("debit").cast(TOTAL).alias("txn_debit"),
             F.sum("credit").cast(TOTAL).alias("txn_credit"))
        .where("any_dual")
    )
    return lines.join(txns, ["entity_id", "txn_no"]).select(
        "row_id", "entity_id", "txn_no", "code", "debit", "credit", "txn_debit", "txn_credit", "dual"
    )


def recast_impact(ledger: DataFrame) -> DataFrame:
    """Gross vs net-side-only debit and credit totals per entity."""
    dr, cr = nz("debit"), nz("credit")
    net = dr - cr
    agg = ledger.groupBy("entity_id").agg(
        F.sum(dr).cast(TOTAL).alias("gross_debit"),
        F.sum(cr).cast(TOTAL).alias("gross_credit"),
        F.sum(F.greatest(net, F.lit(0))).cast(TOTAL).alias("net_debit"),
        F.sum(F.greatest(-net, F.lit(0))).cast(TOTAL).alias("net_credit"),
        F.count(F.when(dual_flag(F.col("debit"), F.col("credit")), 1)).alias("dual_lines"),
    )
    return agg.withColumn("reduction", (F.col("gross_debit") - F.col("net_debit")).cast(TOTAL))


CONTROL_TESTS = ["duplicates", "outliers", "round_numbers", "weekend", "backdated", "manual_journals",
                 "unusual_combinations"]


def line_flags(lag_days: int = 30) -> dict[str, Column]:
    """Tests that need one ledger line only, by name."""
    return {
        "backdated": F.datediff("post_date", "date") > lag_days,
        "dual_sided": dual_flag(F.col("debit"), F.col("credit")),
        "manual_journals": manual_flag(F.col("source")),
        "round_numbers": round_flag(nz("debit") + nz("credit")),
        "weekend": weekend_name(F.col("date")).isNotNull(),
    }


def flagged_lines(ledger: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """``entity_id, row_id, test`` for every hit of ``tests``, all found in one scan."""
    hits = F.array_compact(F.array(*(F.when(hit, F.lit(name)) for name, hit in tests.items())))
    return ledger.select("entity_id", "row_id", F.explode(hits).alias("test"))


def control_findings(ledger: DataFrame, lag_days: int = 30) -> DataFrame:
    """All control hits as one table: (entity_id, test, row_id, voucher_no).

    Row-level tests carry the line's row_id; the voucher-level test carries
    its voucher_no.
    """
    of_line = flagged_lines(ledger, {name: hit for name, hit in line_flags(lag_days).items() if name in CONTROL_TESTS})
    for test, found in (("duplicates", duplicate_postings(ledger)), ("outliers", statistical_outliers(ledger))):
        of_line = of_line.unionByName(found.select("entity_id", "row_id", F.lit(test).alias("test")))
    vouchers = unusual_combinations(ledger).select("entity_id", F.lit("unusual_combinations").alias("test"), "voucher_no")
    return of_line.unionByName(vouchers, allowMissingColumns=True).select("entity_id", "test", "row_id", "voucher_no")


def control_summary(ledger: DataFrame, findings: DataFrame) -> DataFrame:
    """One count per entity and test, zeros included, with untested lines."""
    per_entity = ledger.groupBy("entity_id").agg(
        F.count(F.when(F.col("date").isNull() | F.col("post_date").isNull(), 1)).alias("untested_backdated"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("untested_weekend"),
    )
    grid = per_entity.select(
        "entity_id",
        F.explode(F.array(*[
            F.struct(
                F.lit(t).alias("test"),
                (F.col("untested_backdated") if t == "backdated" else F.col("untested_weekend") if t == "weekend"
                 else F.lit(0).cast("bigint")).alias("untested"),
            ) for t in CONTROL_TESTS
        ])).alias("g"),
    ).select("entity_id", "g.test", "g.untested")
    counts = findings.groupBy("entity_id", "test").agg(F.count(F.lit(1)).alias("count"))
    out = grid.join(counts, ["entity_id", "test"], "left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select(
        "entity_id", "test", cnt.alias("count"), F.col("untested").cast("bigint").alias("untested"),
        F.when(cnt == 0, F.lit("Clean")).otherwise(F.lit("Flagged")).alias("label"),
    )
