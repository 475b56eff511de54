"""Jobs that work on single uploaded files: datasets of their own, rows set aside for correction, and reviews of header mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import statements as st
from ledgerlake.operators import validation as val
from ledgerlake.operators.classify import classify_accounts, extend_with_manual
from ledgerlake.operators.mapping import latest_decisions
from ledgerlake.operators.upload_datasets import file_trial_balances, limitations, placements
from ledgerlake.operators.uploads import mapping_review as _mapping_review
from ledgerlake.plans.common import write_version
from ledgerlake.plans.uploads import TB_FIELDS, UploadInputs, all_uploads

#: Users' standing correction: in a chart of accounts, "Description" holds the account's name.
DEFAULT_OVERRIDES = (("chart_of_accounts", "Description", "account_name"),)


def accepted_files(u: UploadInputs) -> DataFrame:
    """``file_id, accepted`` of ledgers and trial balances: ledgers that pass the gate; trial balances that balance and have known codes."""
    ledgers = u.gate().select("file_id", (~F.col("blocked")).alias("accepted"))
    checked = val.tb_upload_check(u.landed_of("trial_balance", TB_FIELDS)).select("file_id", "balanced")
    unmapped = u.unmapped().select("file_id", F.lit(True).alias("unmapped")).distinct()
    balances = checked.join(unmapped, "file_id", "left").select("file_id", (F.col("balanced") & F.col("unmapped").isNull()).alias("accepted"))
    return ledgers.union(balances)


def upload_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Trial balance and statements of every accepted file by itself; the ledger and other datasets stay as they are."""
    u = UploadInputs(spark, base, all_uploads)
    accepted = write_version(accepted_files(u), u.job.out("datasets/audit"))
    landed = u.landed.join(accepted.where("accepted").select("file_id"), "file_id", "left_semi")
    tb = write_version(file_trial_balances(landed), u.job.out("datasets/trial_balance"))
    chart = classify_accounts(u.t.chart_accounts)
    remembered = latest_decisions(u.t.mapping_decisions).where("source_key is null").select("code", "category")
    ctb = st.classified_tb(tb, placements(chart, extend_with_manual(chart, remembered)))
    # Statements are made per entity and year; here a file takes the entity's place and covers one period.
    own = write_version(ctb.drop("entity_id").withColumnRenamed("file_id", "entity_id").withColumn("fiscal_year", F.lit(0)), u.job.out("datasets/classified"))
    figures = st.statement_figures(own)
    of_file = lambda df: df.withColumnRenamed("entity_id", "file_id").drop("fiscal_year")
    statements = {
        "profit_loss_lines": st.profit_loss_lines(own, figures), "balance_sheet_lines": st.balance_sheet_lines(own, figures),
        "cash_flow_metrics": st.cash_flow_metrics(figures),
    }
    for name, lines in statements.items():
        write_version(of_file(lines), u.job.out(f"datasets/{name}"))
    files = tb.groupBy("file_id", "entity_id", "detected_type").agg(F.bool_or("opened").alias("has_opening"))
    assumed = own.groupBy(F.col("entity_id").alias("file_id")).agg(F.count_if(F.col("rule_no") == 0).alias("assumed"))
    results = of_file(st.with_derived(figures)).select(
        "file_id", "accounts", F.col("unmatched").alias("unplaced"), "revenue", "net_profit", "total_assets", (F.abs("bs_difference") <= 0.01).alias("balanced"))
    results = write_version(files.join(results, "file_id").join(assumed, "file_id"), u.job.out("datasets/results"))
    write_version(limitations(results), u.job.out("datasets/limitations"))
    return results.select("file_id", "entity_id", "detected_type", "accounts", "unplaced", "has_opening", "revenue", "net_profit", "total_assets", "balanced")


def quarantine_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows that fail a check, written with their cells and reasons, for correction and another upload."""
    u = UploadInputs(spark, base, all_uploads)
    found = write_version(val.quarantined(u.gl, u.info, u.unknown()), u.job.out("quarantine"))
    return found.select("file_id", "line_no", "issues", "severity")


def mapping_review(spark: SparkSession, base: str, overrides=DEFAULT_OVERRIDES) -> DataFrame:
    """Every file's header mapping after users' ``overrides``; the files land under the fields they want."""
    u = UploadInputs(spark, base, all_uploads, overrides)
    write_version(u.landed, u.job.out("reviewed_landing"), ["detected_type"])
    return _mapping_review(u.info)
