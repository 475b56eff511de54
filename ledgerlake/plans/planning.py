"""Planning, findings and close jobs per entity and fiscal year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL
from ledgerlake.operators import insights as ins
from ledgerlake.operators import planning as pl
from ledgerlake.operators import statements as st
from ledgerlake.operators.classify import classify_accounts
from ledgerlake.plans.common import Job, write_version
from ledgerlake.plans.statements import StatementInputs

YEARS = (2024, 2025)


def _series(spark, base):
    t = Job(spark, base).t
    return pl.monthly_series(t.ledger_lines, classify_accounts(t.chart_accounts))


def monthly_series(spark: SparkSession, base: str) -> DataFrame:
    return _series(spark, base)


def forecast_sma(spark: SparkSession, base: str) -> DataFrame:
    return pl.forecast_sma(_series(spark, base))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    return pl.forecast_backtest(_series(spark, base))


def derive_budget(spark: SparkSession, base: str) -> DataFrame:
    inp = StatementInputs(spark, base)
    return pl.derive_budget(inp.tb, inp.classified)


def budget_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    inp = StatementInputs(spark, base)
    lines = st.profit_loss_lines(inp.ctb, inp.fig)
    return pl.budget_vs_actual(lines, inp.job.t.budget_lines, inp.classified)


def scenarios(spark: SparkSession, base: str) -> DataFrame:
    inp = StatementInputs(spark, base)
    return pl.scenarios(st.with_derived(inp.fig), inp.job.t.scenario_cases)


def ageing(spark: SparkSession, base: str) -> DataFrame:
    return pl.ageing(Job(spark, base).t.open_items)


def _wide(spark, base):
    inp = StatementInputs(spark, base)
    has_opening = inp.job.t.opening_balances.select("entity_id").distinct().withColumn("has_opening", F.lit(True))
    return inp, ins.wide_figures(inp.fig, has_opening)


def insights_liquidity(spark: SparkSession, base: str) -> DataFrame:
    return ins.liquidity(_wide(spark, base)[1])


def insights_profitability(spark: SparkSession, base: str) -> DataFrame:
    return ins.profitability(_wide(spark, base)[1])


def insights_working_capital(spark: SparkSession, base: str) -> DataFrame:
    return ins.working_capital_findings(_wide(spark, base)[1])


def insights_cash(spark: SparkSession, base: str) -> DataFrame:
    return ins.cash(_wide(spark, base)[1])


def insights(spark: SparkSession, base: str) -> DataFrame:
    """Ranked findings of every entity-year, written per entity and year."""
    inp, w = _wide(spark, base)
    found = write_version(ins.ranked_insights(w), inp.job.out("insights"), ["entity_id", "fiscal_year"])
    return found.select("entity_id", "fiscal_year", "rule", "severity", "category", "value", "rank")


def insight_counts(spark: SparkSession, base: str) -> DataFrame:
    inp, w = _wide(spark, base)
    return ins.insight_counts(ins.ranked_insights(w), inp.fig.select("entity_id", "fiscal_year"))


def mgmt_summary(spark: SparkSession, base: str) -> DataFrame:
    _, w = _wide(spark, base)
    return ins.ranked_insights(w).where(F.col("rank") <= 6).select(
        "entity_id", "fiscal_year", "rank", "rule", "severity", "category")


def _ageing_by_year(items: DataFrame) -> DataFrame:
    """Ageing totals per (entity, ledger) at 31 December of each year."""
    parts = []
    for y in YEARS:
        a = pl.ageing(items, f"{y}-12-31").groupBy("entity_id", "ledger").agg(F.sum("total").alias("total"))
        parts.append(a.withColumn("fiscal_year", F.lit(y)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def close_checklist(spark: SparkSession, base: str) -> DataFrame:
    from ledgerlake.operators import recon as rc
    from ledgerlake.operators.trial_balance import tb_totals
    from ledgerlake.plans.recon import ReconInputs
    from ledgerlake.sources.tables import checkpoint_root

    inp = StatementInputs(spark, base)
    t = inp.job.t
    ey = inp.fig.select("entity_id", "fiscal_year")
    checkpoint_root(spark)
    r = ReconInputs(spark, base)
    exact, timing = r.passes()
    timing = timing.checkpoint()
    res = rc.residuals(r.books, r.stmts, exact, timing)
    rec = rc.reconciliation_statement(r.books, r.stmts, t.bank_lines, t.opening_balances, r.banks, exact, timing, res)
    has_bank = t.bank_lines.select("entity_id").distinct().withColumn("has_bank", F.lit(True))
    bank = rec.select("entity_id", F.col("reconciled").alias("bank_reconciled")).join(has_bank, "entity_id", "full")
    aa = st.ar_ap_summary(inp.fig)
    ag = _ageing_by_year(t.open_items)
    sub = aa.join(ag, ["entity_id", "fiscal_year", "ledger"], "left").select(
        "entity_id", "fiscal_year", "ledger",
        (F.abs(F.coalesce("total", F.lit(0)) - F.col("balance")) <= 0.01).alias("ok"))
    subw = sub.groupBy("entity_id", "fiscal_year").agg(
        F.bool_and(F.when(F.col("ledger") == "AR", F.col("ok"))).alias("ar_ok"),
        F.bool_and(F.when(F.col("ledger") == "AP", F.col("ok"))).alias("ap_ok"))
    dep = inp.classified.groupBy("entity_id").agg(
        F.bool_or(F.coalesce(F.lower("grouping_label").contains("depreciation"), F.lit(False))).alias("has_depreciation"))
    sus = t.chart_accounts.groupBy("entity_id").agg(
        F.bool_or(F.coalesce(F.lower("account_name").contains("suspense"), F.lit(False))).alias("has_suspense"))
    tbt = tb_totals(inp.tb).where(F.col("stage") == "closing").select(
        "entity_id", "fiscal_year", F.col("balanced").alias("tb_balanced"))
    fs = (st.balance_sheet_metrics(inp.fig).select("entity_id", "fiscal_year", F.col("balanced").alias("bsb"))
          .join(st.cash_flow_metrics(inp.fig).select("entity_id", "fiscal_year", F.col("reconciled").alias("cfr")),
                ["entity_id", "fiscal_year"])
          .select("entity_id", "fiscal_year", (F.col("bsb") & F.col("cfr")).alias("fs_ok")))
    flags = (ey.join(bank, "entity_id", "left").join(subw, ["entity_id", "fiscal_year"], "left")
             .join(dep, "entity_id", "left").join(sus, "entity_id", "left")
             .join(tbt, ["entity_id", "fiscal_year"], "left").join(fs, ["entity_id", "fiscal_year"], "left"))
    return ins.close_checklist(ey, flags)


def kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    from ledgerlake.operators import controls as c
    from ledgerlake.operators.anomaly import isolation_forest_scores

    inp = StatementInputs(spark, base)
    t = inp.job.t
    d = ins.wide_figures(inp.fig, t.opening_balances.select("entity_id").distinct().withColumn("has_opening", F.lit(True)))
    ledger = t.ledger_lines
    year = F.year("date").alias("fiscal_year")

    def per_year(df: DataFrame, *names: str) -> DataFrame:
        return df.groupBy("entity_id", "fiscal_year").agg(*[F.count(F.when(F.col("test") == name, 1)).alias(name) for name in names])

    scores = isolation_forest_scores(c.account_zscores(ledger), keep=lambda scores: write_version(scores, inp.job.out("kpi_summary/anomaly_scores")))
    hits = lambda df, name: df.select("row_id", "entity_id", F.lit(name).alias("test"))
    undated = hits(c.statistical_outliers(ledger), "outliers").unionByName(hits(scores.where("flagged"), "anomalies"))
    dated = lambda df, name: df.select("entity_id", year, F.lit(name).alias("test"))
    counts = [per_year(undated.join(ledger.select("row_id", year), "row_id"), "outliers", "anomalies"),
              per_year(dated(c.round_numbers(ledger), "round_numbers").unionByName(dated(c.weekend_postings(ledger), "weekend")), "round_numbers", "weekend")]
    out = d
    for cnt in counts:
        out = out.join(cnt, ["entity_id", "fiscal_year"], "left")

    def z(n):
        return F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)

    return out.select(
        "entity_id", "fiscal_year", "revenue", F.col("gross_margin_pct").alias("gross_margin"), "net_profit",
        "total_assets", F.col("cash").cast(TOTAL).alias("closing_cash"), "current_ratio",
        z("outliers"), z("round_numbers"), z("weekend"), z("anomalies"))
