"""Validation of landed ledger uploads, one issue table for all files.

Row-level checks are boolean columns computed in one projection and counted
in one aggregation per file; only the duplicate, unknown-code and journal
checks group by other keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, amount_is_bad, code_key, is_blank, parse_amount, parse_date
from ledgerlake.operators.joins import null_safe_join

GL_IDENTITY = ["txn_no", "date", "voucher_no", "account_code", "narration", "debit", "credit"]


def coerce_amounts(landed: DataFrame) -> DataFrame:
    return landed.select(
        "file_id", "line_no",
        parse_amount("debit").alias("debit"), parse_amount("credit").alias("credit"),
        amount_is_bad("debit").alias("debit_bad"), amount_is_bad("credit").alias("credit_bad"),
    )


def _maps(field: str):
    return F.array_contains("present", F.lit(field))


def row_tests() -> dict[str, tuple[Column, list[str]]]:
    """Per row-level check whether a landed row fails it, and the fields that its file must map for it to count."""
    d0, c0 = F.coalesce(parse_amount("debit"), F.lit(0)), F.coalesce(parse_amount("credit"), F.lit(0))
    return {
        "val_missing::account_code": (is_blank("account_code"), ["account_code"]),
        "val_non_numeric::debit": (amount_is_bad("debit"), ["debit"]),
        "val_non_numeric::credit": (amount_is_bad("credit"), ["credit"]),
        "val_dual_zero::dual_sided_entry": ((d0 != 0) & (c0 != 0), ["debit", "credit"]),
        "val_dual_zero::zero_value_entry": ((d0 == 0) & (c0 == 0), ["debit", "credit"]),
        "val_dates::invalid_dates": (~is_blank("date") & parse_date("date").isNull(), ["date"]),
        "val_dates::missing_dates": (is_blank("date"), ["date"]),
    }


def row_checks(landed: DataFrame, info: DataFrame) -> DataFrame:
    """Per-file counts of the row-level checks (one aggregation)."""
    rows = landed.join(info.select("file_id", "present"), "file_id")
    d, c = parse_amount("debit"), parse_amount("credit")
    d0, c0 = F.coalesce(d, F.lit(0)), F.coalesce(c, F.lit(0))
    failing = lambda check: F.count(F.when(row_tests()[check][0], 1))
    return rows.groupBy("file_id").agg(
        F.first("present").alias("present"),
        failing("val_missing::account_code").alias("blank_code"),
        failing("val_non_numeric::debit").alias("bad_debit"),
        failing("val_non_numeric::credit").alias("bad_credit"),
        failing("val_dual_zero::dual_sided_entry").alias("dual"),
        failing("val_dual_zero::zero_value_entry").alias("zero"),
        failing("val_dates::invalid_dates").alias("bad_date"),
        failing("val_dates::missing_dates").alias("blank_date"),
        F.sum(d0).cast(TOTAL).alias("sum_debit"),
        F.sum(c0).cast(TOTAL).alias("sum_credit"),
    )


def val_missing(checks: DataFrame) -> DataFrame:
    return checks.where(_maps("account_code") & (F.col("blank_code") > 0)).select(
        "file_id", F.lit("account_code").alias("field"), F.lit("ERROR").alias("severity"),
        F.col("blank_code").cast("bigint").alias("count"))


def val_non_numeric(checks: DataFrame) -> DataFrame:
    parts = [
        checks.where(_maps(f) & (F.col(f"bad_{f}") > 0)).select(
            "file_id", F.lit(f).alias("field"), F.lit("ERROR").alias("severity"), F.col(f"bad_{f}").cast("bigint").alias("count"))
        for f in ("debit", "credit")
    ]
    return parts[0].unionByName(parts[1])


def val_dual_zero(checks: DataFrame) -> DataFrame:
    both = checks.where(_maps("debit") & _maps("credit"))
    parts = [
        both.where(F.col(col) > 0).select("file_id", F.lit(name).alias("check_name"), F.lit("WARNING").alias("severity"),
                                          F.col(col).cast("bigint").alias("count"))
        for name, col in (("dual_sided_entry", "dual"), ("zero_value_entry", "zero"))
    ]
    return parts[0].unionByName(parts[1])


def val_dates(checks: DataFrame) -> DataFrame:
    m = checks.where(_maps("date"))
    parts = [
        m.where(F.col(col) > 0).select("file_id", F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
                                       F.col(col).cast("bigint").alias("count"))
        for name, sev, col in (("invalid_dates", "ERROR", "bad_date"), ("missing_dates", "WARNING", "blank_date"))
    ]
    return parts[0].unionByName(parts[1])


def repeated_rows(landed: DataFrame, info: DataFrame) -> DataFrame:
    """Identity values that occur more than once in a file, with their number ``n``."""
    files = info.where(_maps("account_code")).select("file_id")
    return landed.join(files, "file_id").groupBy("file_id", *GL_IDENTITY).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def val_duplicates(landed: DataFrame, info: DataFrame) -> DataFrame:
    """Rows repeated on the identity fields within one file (nulls equal)."""
    return (
        repeated_rows(landed, info).groupBy("file_id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("groups"))
        .select("file_id", F.lit("WARNING").alias("severity"), "rows", "groups")
    )


def val_unknown_codes(landed: DataFrame, chart: DataFrame, reference: DataFrame, decisions: DataFrame) -> DataFrame:
    """Codes the entity's chart, the reference chart and global decisions do not know."""
    used = (
        landed.select("file_id", "entity_id", code_key("account_code").alias("code"))
        .where(F.col("code") != "")
        .groupBy("file_id", "entity_id", "code").agg(F.count(F.lit(1)).alias("rows"))
    )
    entity_codes = chart.select("entity_id", code_key("account_code").alias("code")).distinct()
    ref = reference.select(code_key("account_code").alias("code")).distinct()
    glob = decisions.where(F.col("source_key").isNull() & ~is_blank_text("category")).select(
        code_key("account_code").alias("code")).distinct()
    known_any = ref.unionByName(glob).distinct()
    out = used.join(entity_codes, ["entity_id", "code"], "left_anti").join(known_any, "code", "left_anti")
    return out.select("file_id", "code", F.col("rows").cast("bigint").alias("rows"), F.lit("ERROR").alias("severity"))


def is_blank_text(c):
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.trim(col) == "")


def voucher() -> Column:
    """What a landed row is balanced by: its voucher, without one its transaction, without either ''."""
    return F.coalesce(F.when(~is_blank("voucher_no"), F.col("voucher_no")), F.when(~is_blank("txn_no"), F.col("txn_no")), F.lit(""))


def unbalanced_vouchers(landed: DataFrame) -> DataFrame:
    """``file_id, voucher`` of vouchers whose sides differ by more than a cent."""
    net = F.coalesce(parse_amount("debit"), F.lit(0)) - F.coalesce(parse_amount("credit"), F.lit(0))
    return landed.groupBy("file_id", voucher().alias("voucher")).agg(F.sum(net).alias("diff")).where("abs(diff) > 0.01").drop("diff")


def unbalanced(landed: DataFrame) -> DataFrame:
    """Files with an unbalanced voucher."""
    return unbalanced_vouchers(landed).select("file_id", F.lit(True).alias("unbalanced_journals")).distinct()


WARNINGS = ["val_dual_zero::dual_sided_entry", "val_dual_zero::zero_value_entry", "val_duplicates", "val_dates::missing_dates"]


def quarantined(landed: DataFrame, info: DataFrame, unknown: DataFrame) -> DataFrame:
    """Landed ledger rows with at least one issue: all their cells, ``issues`` (sorted names) and ``severity``.

    Checks of groups come back to their rows: every copy of a repeated row and
    every row of an unbalanced voucher has the issue.  ``unknown`` is what
    ``val_unknown_codes`` found.  A ledger file without rows gives one row, at
    its header line.
    """
    rows = landed.join(info.select("file_id", "present"), "file_id").withColumn("code", code_key("account_code")).withColumn("voucher", voucher())
    repeated = repeated_rows(landed, info).withColumn("repeated", F.lit(True)).drop("n")
    rows = null_safe_join(rows, repeated, ["file_id", *GL_IDENTITY], "left")
    rows = rows.join(unknown.select("file_id", "code", F.lit(True).alias("unknown")), ["file_id", "code"], "left")
    rows = rows.join(unbalanced_vouchers(landed).withColumn("unbalanced", F.lit(True)), ["file_id", "voucher"], "left")
    tests = {name: test & F.forall(F.array(*map(F.lit, fields)), lambda f: F.array_contains("present", f)) for name, (test, fields) in row_tests().items()}
    tests |= {"val_duplicates": F.col("repeated"), "val_unknown_codes": F.col("unknown"), "unbalanced_journals": F.col("unbalanced")}
    issues = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in sorted(tests.items()))))
    found = rows.withColumn("issues", issues).where(F.size("issues") > 0).select(*landed.columns, "issues")
    ledgers = info.where("detected_type = 'general_ledger'").join(landed.select("file_id").distinct(), "file_id", "left_anti")
    empty = ledgers.select("file_id", "entity_id", "file_name", F.col("header_line").alias("line_no"), F.array(F.lit("empty_file")).alias("issues"))
    minor = F.forall("issues", lambda i: i.isin(WARNINGS))
    return found.unionByName(empty, allowMissingColumns=True).withColumn("severity", F.when(minor, "WARNING").otherwise("ERROR"))


def validation_report(info: DataFrame, checks: DataFrame, journals: DataFrame, duplicates: DataFrame,
                      unknown: DataFrame, missing: DataFrame) -> DataFrame:
    """One status per ledger file from the union of its issues."""
    gl = info.where(F.col("detected_type") == "general_ledger").select("file_id")
    issues = (
        val_missing(checks).select("file_id", F.concat(F.lit("val_missing::"), "field").alias("check"), "severity")
        .unionByName(val_non_numeric(checks).select("file_id", F.concat(F.lit("val_non_numeric::"), "field").alias("check"), "severity"))
        .unionByName(val_dual_zero(checks).select("file_id", F.concat(F.lit("val_dual_zero::"), "check_name").alias("check"), "severity"))
        .unionByName(val_dates(checks).select("file_id", F.concat(F.lit("val_dates::"), "check_name").alias("check"), "severity"))
        .unionByName(duplicates.select("file_id", F.lit("val_duplicates").alias("check"), "severity"))
        .unionByName(unknown.select("file_id").distinct().select("file_id", F.lit("val_unknown_codes").alias("check"),
                                                                  F.lit("ERROR").alias("severity")))
        .unionByName(missing.where(F.col("n_missing") > 0).select("file_id", F.lit("missing_required_columns").alias("check"),
                                                                   F.lit("ERROR").alias("severity")))
        .unionByName(journals.where("unbalanced_journals").select("file_id", F.lit("unbalanced_journals").alias("check"),
                                                                   F.lit("ERROR").alias("severity")))
        .unionByName(checks.where(F.abs(F.col("sum_debit") - F.col("sum_credit")) > 0.01).select(
            "file_id", F.lit("unbalanced_totals").alias("check"), F.lit("ERROR").alias("severity")))
    )
    per_file = issues.groupBy("file_id").agg(
        F.count(F.when(F.col("severity") == "ERROR", 1)).alias("errors"),
        F.count(F.when(F.col("severity") == "WARNING", 1)).alias("warnings"),
        F.sort_array(F.collect_set("check")).alias("checks"),
    )
    out = gl.join(per_file, "file_id", "left")
    errors = F.coalesce("errors", F.lit(0)).cast("bigint")
    warnings = F.coalesce("warnings", F.lit(0)).cast("bigint")
    status = F.when(errors > 0, "ERROR").when(warnings > 0, "WARNING").otherwise("PASS")
    return out.select("file_id", status.alias("status"), errors.alias("errors"), warnings.alias("warnings"),
                      F.coalesce("checks", F.array().cast("array<string>")).alias("checks"))


def tb_upload_check(landed_tb: DataFrame, tolerance: float = 0.01) -> DataFrame:
    rows = landed_tb.where(~is_blank("account_code"))
    a = {f: F.coalesce(parse_amount(f), F.lit(0)) for f in
         ["opening_debit", "opening_credit", "period_debit", "period_credit", "closing_debit", "closing_credit"]}
    roll = (a["opening_debit"] - a["opening_credit"]) + (a["period_debit"] - a["period_credit"]) - (
        a["closing_debit"] - a["closing_credit"])
    agg = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(a["opening_debit"] - a["opening_credit"]).cast(TOTAL).alias("opening_diff"),
        F.sum(a["period_debit"] - a["period_credit"]).cast(TOTAL).alias("period_diff"),
        F.sum(a["closing_debit"] - a["closing_credit"]).cast(TOTAL).alias("closing_diff"),
        F.count(F.when(F.abs(roll) > tolerance, 1)).alias("accounts_off"),
    )
    ok = ((F.abs("opening_diff") <= tolerance) & (F.abs("period_diff") <= tolerance)
          & (F.abs("closing_diff") <= tolerance) & (F.col("accounts_off") == 0))
    return agg.select("file_id", F.col("rows").cast("bigint"), "opening_diff", "period_diff", "closing_diff",
                      F.col("accounts_off").cast("bigint"), ok.alias("balanced"))
