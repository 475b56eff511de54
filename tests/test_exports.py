"""Report export and quick profiles."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.plans import planning, profiling, statements


def test_manifest_counts_the_rows_of_each_report(spark, data_dir):
    got = {(r.report, r.entity_id, r.fiscal_year): r.rows for r in profiling.export_reports(spark, data_dir).collect()}
    for name, job in (("profit_loss", statements.profit_loss_lines), ("budget_vs_actual", planning.budget_vs_actual)):
        want = {(name, r.entity_id, r.fiscal_year): r["count"] for r in job(spark, data_dir).groupBy("entity_id", "fiscal_year").count().collect()}
        assert want == {k: v for k, v in got.items() if k[0] == name}
    assert {k[0] for k in got} >= {"controls", "bank_reconciliation", "ageing", "forecast", "close_checklist"}


def test_lists_and_formulas_are_made_safe(spark):
    df = spark.createDataFrame([(1, ["=a", "b"], "-x", Decimal(-3))], "entity_id long, codes array<string>, note string, amount decimal(18,2)")
    assert profiling.sanitized(df).first()[:3] == (1, "'=a; b", "'-x")


def test_quick_profile_is_exact_for_few_values_and_close_for_many(spark, data_dir):
    exact = profiling.profile_table(spark, data_dir).select("table_name", "column_name", "distinct_values")
    rows = profiling.profile_approx(spark, data_dir).join(exact, ["table_name", "column_name"]).select(
        "distinct_values", F.col("distinct_values_approx").alias("estimate")).collect()
    assert rows and all(r.estimate == r.distinct_values if r.distinct_values < 100 else abs(r.estimate / r.distinct_values - 1) < 0.1 for r in rows)
