"""Profiling, dataset summary and export jobs."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerlake.functions.columns import is_formula_text, sanitize_text
from ledgerlake.operators import statements as st
from ledgerlake.operators.profiling import profile, value_counts as _value_counts
from ledgerlake.plans import controls, planning, recon, statements
from ledgerlake.plans.common import Job, dealt_out, write_version

PROFILED = ["ledger_lines", "chart_accounts", "opening_balances", "bank_lines"]
DATASET_TABLES = ["ledger_lines", "chart_accounts", "opening_balances", "bank_lines", "budget_lines", "open_items",
                  "upload_files"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_table(spark: SparkSession, base: str) -> DataFrame:
    t = Job(spark, base).t
    return _union([profile(getattr(t, name), name) for name in PROFILED])


def profile_approx(spark: SparkSession, base: str) -> DataFrame:
    t = Job(spark, base).t
    return _union([profile(getattr(t, name), name, approx=True) for name in PROFILED])


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    return _value_counts(Job(spark, base).t.ledger_lines)


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows per entity and table, zeros included for every table name."""
    t = Job(spark, base).t
    counts = _union([getattr(t, n).groupBy("entity_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "table_name", F.lit(n)) for n in DATASET_TABLES])
    grid = counts.select("entity_id").distinct().select(
        "entity_id", F.explode(F.array(*[F.lit(n) for n in DATASET_TABLES])).alias("table_name"))
    return grid.join(counts, ["entity_id", "table_name"], "left").select(
        "entity_id", "table_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def sanitize_export(spark: SparkSession, base: str) -> DataFrame:
    ledger = Job(spark, base).t.ledger_lines
    return ledger.select("row_id", sanitize_text("narration").alias("narration_safe"),
                         is_formula_text("narration").alias("changed"))


def sanitized(df: DataFrame) -> DataFrame:
    """``df`` as a spreadsheet can hold it: lists joined to text, formula-like text neutralised."""
    def cell(f):
        text = F.array_join(f.name, "; ") if isinstance(f.dataType, ArrayType) else F.col(f.name)
        return (sanitize_text(text) if isinstance(f.dataType, (ArrayType, StringType)) else text).alias(f.name)

    return df.select(*[cell(f) for f in df.schema.fields])


def export_reports(spark: SparkSession, base: str) -> DataFrame:
    """Writes every result table as CSV files per entity and fiscal year.

    Returns what was written: report, entity_id, fiscal_year, rows.  Reports
    over the whole span have no fiscal year.  Each run writes a new folder.
    """
    from ledgerlake.operators.insights import ranked_insights, wide_figures

    inp = statements.StatementInputs(spark, base)
    job = inp.job
    # The ledger is scanned once for all statements.
    tb = write_version(inp.tb, job.out("exports_input/trial_balance"), ["fiscal_year"])
    ctb = st.classified_tb(tb, inp.classified)
    fig = st.statement_figures(ctb)
    has_opening = job.t.opening_balances.select("entity_id").distinct().withColumn("has_opening", F.lit(True))
    reports = {
        "trial_balance": tb,
        "profit_loss": st.profit_loss_lines(ctb, fig),
        "balance_sheet": st.balance_sheet_lines(ctb, fig),
        "cash_flow": st.cash_flow_metrics(fig),
        "ratios": st.ratios(fig),
        "working_capital": st.working_capital(fig),
        "ar_ap_summary": st.ar_ap_summary(fig),
        "insights": ranked_insights(wide_figures(fig, has_opening)),
        "budget_vs_actual": planning.budget_vs_actual(spark, base),
        "scenarios": planning.scenarios(spark, base),
        "close_checklist": planning.close_checklist(spark, base),
        "monthly_series": planning.monthly_series(spark, base),
        "forecast": planning.forecast_sma(spark, base),
        "ageing": planning.ageing(spark, base),
        "controls": controls.control_summary(spark, base),
        "bank_reconciliation": recon.recon_statement(spark, base),
    }
    run = job.out(f"exports/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")

    def write(name: str, df: DataFrame) -> DataFrame:
        keys = [k for k in ("entity_id", "fiscal_year") if k in df.columns]
        dealt_out(sanitized(df), keys).write.option("header", True).option("escape", '"').partitionBy(*keys).csv(f"{run}/{name}")
        columns = ", ".join([f"`{c}` string" for c in df.columns if c not in keys] + [f"{k} bigint" for k in keys])
        # Quoted cells may hold line breaks.
        rows = spark.read.schema(columns).option("header", True).option("multiLine", True).option("escape", '"').csv(f"{run}/{name}")
        year = F.col("fiscal_year") if "fiscal_year" in keys else F.lit(None)
        return rows.groupBy(F.col("entity_id").cast("bigint").alias("entity_id"), year.cast("int").alias("fiscal_year")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "entity_id", "fiscal_year", "rows")

    # Small reports leave most of a cluster idle, so several are written at a time.
    with ThreadPoolExecutor(4) as pool:
        manifests = list(pool.map(write, reports.keys(), reports.values()))
    return _union(manifests)
