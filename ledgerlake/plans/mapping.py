"""Chart-of-accounts mapping jobs: remembered decisions, known codes,
comparison of uploaded charts and placement of unclassified accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import code_key, code_number
from ledgerlake.operators.classify import classify_accounts, extend_with_manual
from ledgerlake.operators.mapping import known_codes as _known_codes
from ledgerlake.operators.mapping import latest_decisions, reference_codes, remembered
from ledgerlake.plans.common import Job
from ledgerlake.sources.stored_table import StoredTable

MAPPING_COLUMNS = ["source_key", "code", "category", "account_name", "confirmed_at", "decision_id"]


MAPPING_TABLE = "source_key string, code string, category string, account_name string, confirmed_at timestamp_ntz, decision_id bigint"


def mapping_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Latest decision per (source_key, code), merged into the mapping table:
    the table is rebuilt from its previous state plus the new decisions, so
    a later decision always replaces an older one."""
    job = Job(spark, base)
    table = StoredTable(spark, job.out("mapping_table"), MAPPING_TABLE)
    latest = latest_decisions(job.t.mapping_decisions).select(*MAPPING_COLUMNS)
    return table.replace(latest_decisions_union(table.read(), latest))


def latest_decisions_union(previous: DataFrame, latest: DataFrame) -> DataFrame:
    both = previous.unionByName(latest)
    best = both.groupBy("source_key", "code").agg(
        F.max_by(F.struct("category", "account_name", "confirmed_at", "decision_id"),
                 F.struct("confirmed_at", "decision_id")).alias("d"))
    return best.select("source_key", "code", "d.category", "d.account_name", "d.confirmed_at", "d.decision_id")


def normalise_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every raw account code in ledger, charts, opening balances and budgets with its normalised form."""
    t = Job(spark, base).t
    tables = (t.ledger_lines, t.chart_accounts, t.opening_balances, t.budget_lines)
    # Distinct per table first, so the union is small.
    raw = [x.select(F.col("account_code").alias("raw_code")).where("raw_code is not null").distinct() for x in tables]
    codes = raw[0].union(raw[1]).union(raw[2]).union(raw[3]).distinct().withColumn("code", code_key("raw_code"))
    return codes.select("raw_code", "code", code_number("code").isNotNull().alias("is_numeric"))


def known_codes(spark: SparkSession, base: str) -> DataFrame:
    t = Job(spark, base).t
    return _known_codes(t.reference_accounts, t.mapping_decisions)


def extend_coa(spark: SparkSession, base: str) -> DataFrame:
    t = Job(spark, base).t
    latest = latest_decisions(t.mapping_decisions)
    glob = latest.where(F.col("source_key").isNull()).select("code", "category")
    return extend_with_manual(classify_accounts(t.chart_accounts), glob)


def coa_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Each uploaded chart against the reference chart and remembered
    decisions: Matched, New (remembered category) or Unmapped."""
    from ledgerlake.plans.uploads import UploadInputs

    u = UploadInputs(spark, base)
    rows = u.landed.where(F.col("detected_type") == "chart_of_accounts").select(
        "file_id", code_key("account_code").alias("code"),
        F.concat(F.lit("chart_of_accounts::"), F.lower(F.trim("file_name"))).alias("source_key"),
    )
    per_code = rows.groupBy("file_id", "source_key", "code").agg(F.count(F.lit(1)).alias("occurrences"))
    ref = reference_codes(u.t.reference_accounts).select("code", F.col("category").alias("ref_category"),
                                                          F.lit(True).alias("in_ref"))
    r = remembered(per_code, latest_decisions(u.t.mapping_decisions)).join(ref, "code", "left")
    status = (F.when(F.col("code") == "", "Missing code").when(F.col("in_ref"), "Matched")
              .when(F.col("remembered").isNotNull(), "New").otherwise("Unmapped"))
    category = (F.when(F.col("code") == "", F.lit(None)).when(F.col("in_ref"), F.col("ref_category"))
                .when(F.col("remembered").isNotNull(), F.col("remembered")))
    return r.select("file_id", "code", status.alias("status"), category.cast("string").alias("category"),
                    F.col("occurrences").cast("bigint"), (F.col("occurrences") > 1).alias("duplicate"))
