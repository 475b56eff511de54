"""Jobs over one dataset run side by side, and re-runs show only the current data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerlake.operators.planning import scenarios
from ledgerlake.plans import mapping, statements, uploads
from ledgerlake.plans.common import write_small_groups


def test_upload_jobs_run_side_by_side(spark, data_dir):
    jobs = [uploads.detect_header_row, uploads.map_headers, uploads.missing_fields, uploads.process_gate]
    frames = [job(spark, data_dir) for job in jobs]  # all are read after the last one was made
    with ThreadPoolExecutor(4) as pool:
        assert all(n > 0 for n in pool.map(lambda df: df.count(), frames))


def test_a_removed_entity_leaves_the_trial_balance(spark, data_dir, tmp_path):
    base = f"{tmp_path}/data"

    def write_tables(wanted):
        for table in ("ledger_lines", "opening_balances", "chart_accounts"):
            spark.read.parquet(f"{data_dir}/{table}.parquet").where(wanted).write.mode("overwrite").parquet(f"{base}/{table}.parquet")

    write_tables(F.lit(True))
    before = statements.tb_from_gl(spark, base)
    assert dict(before.dtypes)["entity_id"] == "bigint"
    gone = before.select("entity_id").orderBy(F.desc("entity_id")).first()[0]
    write_tables(F.col("entity_id") != gone)
    spark.catalog.clearCache()
    assert statements.tb_from_gl(spark, base).where(F.col("entity_id") == gone).count() == 0
    assert before.where(F.col("entity_id") == gone).count() > 0


def test_scenarios_give_the_full_product(spark):
    names = ["revenue", "finance_costs", "net_profit", "current_assets", "current_liabilities", "cash", "receivables", "payables"]
    figures = spark.range(1, 4).select(F.col("id").alias("entity_id"), F.lit(2024).alias("fiscal_year"), *(F.lit(100.0).alias(n) for n in names))
    cases = spark.range(50).select(F.col("id").cast("string").alias("scenario"), *(F.lit(0.1).alias(n) for n in ("rev_growth", "cogs_pct", "opex_pct")), F.lit(30.0).alias("dso"), F.lit(30.0).alias("dpo"))
    assert scenarios(figures, cases).count() == 150


@pytest.mark.parametrize(("raw", "code", "numeric"), [(" 1000 ", "1000", True), ("1000.0", "1000", True), ("nan", "", False), ("SUSP-01", "SUSP-01", False)])
def test_codes_are_normalised(spark, tmp_path, raw, code, numeric):
    for name in ("ledger_lines", "chart_accounts", "opening_balances", "budget_lines"):
        spark.createDataFrame([(raw,), (None,)], "account_code string").write.parquet(f"{tmp_path}/{name}.parquet")
    assert [tuple(r) for r in mapping.normalise_codes(spark, str(tmp_path)).collect()] == [(raw, code, numeric)]


def test_small_tables_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(40).selectExpr("id % 20 as entity_id", "id")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("entity_id").orderBy("id")))
    assert write_small_groups(ranked, f"{tmp_path}/table", ["entity_id"]).count() == 40
    files = [f.name for f in tmp_path.glob("table/*/*/*.parquet")]
    assert len(files) == 20 and len({name[:10] for name in files}) > 4
