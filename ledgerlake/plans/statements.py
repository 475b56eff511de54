"""Statement jobs: trial balances, statements, ratios and checks for every
entity and fiscal year of a dataset in one plan each."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL
from ledgerlake.functions.rules import CLASSIFICATION_RULES, COMPANY_RULES
from ledgerlake.operators import statements as st
from ledgerlake.operators.classify import classification_summary as _classification_summary
from ledgerlake.operators.classify import classify_accounts as _classify
from ledgerlake.operators.classify import moved_accounts
from ledgerlake.operators.classify import unclassified_accounts as _unclassified
from ledgerlake.operators.group_statements import group_statements as _group
from ledgerlake.operators.period_close import account_names, closing_journals
from ledgerlake.operators.trial_balance import ledger_summary, month_end_balances, trial_balance
from ledgerlake.operators.trial_balance import tb_totals as _tb_totals
from ledgerlake.plans.common import Job, dealt_out, new_version, read_back, write_small_groups, write_version

TB_COLUMNS = ["entity_id", "fiscal_year", "code", "opening_debit", "opening_credit", "period_debit",
              "period_credit", "closing_debit", "closing_credit"]


class StatementInputs:
    """Lazily built frames shared by the statement jobs of one dataset."""

    def __init__(self, spark: SparkSession, base: str):
        self.job = Job(spark, base)
        t = self.job.t
        self.tb = trial_balance(t.ledger_lines, t.opening_balances)
        self.classified = _classify(t.chart_accounts)
        self.ctb = st.classified_tb(self.tb, self.classified)
        self.fig = st.statement_figures(self.ctb)


def tb_from_gl(spark: SparkSession, base: str) -> DataFrame:
    """Trial balance per entity, fiscal year (2024, 2025) and account, written
    partitioned by entity and year and read back."""
    inp = StatementInputs(spark, base)
    return write_small_groups(inp.tb, inp.job.out("trial_balance"), ["entity_id", "fiscal_year"]).select(*TB_COLUMNS)


def classify_accounts(spark: SparkSession, base: str) -> DataFrame:
    return _classify(Job(spark, base).t.chart_accounts)


def classification_summary(spark: SparkSession, base: str) -> DataFrame:
    return _classification_summary(_classify(Job(spark, base).t.chart_accounts))


def unclassified_accounts(spark: SparkSession, base: str) -> DataFrame:
    return _unclassified(_classify(Job(spark, base).t.chart_accounts))


def gl_summary(spark: SparkSession, base: str) -> DataFrame:
    return ledger_summary(Job(spark, base).t.ledger_lines)


def tb_totals(spark: SparkSession, base: str) -> DataFrame:
    t = Job(spark, base).t
    return _tb_totals(trial_balance(t.ledger_lines, t.opening_balances))


def running_balance(spark: SparkSession, base: str) -> DataFrame:
    t = Job(spark, base).t
    return month_end_balances(t.ledger_lines, t.opening_balances)


def profit_loss_metrics(spark: SparkSession, base: str) -> DataFrame:
    return st.profit_loss_metrics(StatementInputs(spark, base).fig)


def profit_loss_lines(spark: SparkSession, base: str) -> DataFrame:
    inp = StatementInputs(spark, base)
    return st.profit_loss_lines(inp.ctb, inp.fig)


def balance_sheet_metrics(spark: SparkSession, base: str) -> DataFrame:
    return st.balance_sheet_metrics(StatementInputs(spark, base).fig)


def balance_sheet_lines(spark: SparkSession, base: str) -> DataFrame:
    inp = StatementInputs(spark, base)
    return st.balance_sheet_lines(inp.ctb, inp.fig)


def cash_flow_metrics(spark: SparkSession, base: str) -> DataFrame:
    return st.cash_flow_metrics(StatementInputs(spark, base).fig)


def bs_equation(spark: SparkSession, base: str) -> DataFrame:
    return st.bs_equation(StatementInputs(spark, base).fig)


def ratios(spark: SparkSession, base: str) -> DataFrame:
    return st.ratios(StatementInputs(spark, base).fig)


def working_capital(spark: SparkSession, base: str) -> DataFrame:
    return st.working_capital(StatementInputs(spark, base).fig)


def ar_ap_summary(spark: SparkSession, base: str) -> DataFrame:
    return st.ar_ap_summary(StatementInputs(spark, base).fig)


def largest_cost(spark: SparkSession, base: str) -> DataFrame:
    inp = StatementInputs(spark, base)
    return st.largest_cost(inp.ctb, inp.fig)


def orphan_codes(spark: SparkSession, base: str) -> DataFrame:
    from ledgerlake.operators.checks import orphan_codes as _orphans

    t = Job(spark, base).t
    return _orphans(t.ledger_lines, t.opening_balances, t.chart_accounts)


def statement_bundle(spark: SparkSession, base: str) -> DataFrame:
    """Flagship job: every statement for all entities and years in one run.

    The classified chart and the trial balance are written first and the
    statements are computed from the written trial balance, so the ledger
    is scanned and shuffled once and lineage is cut at a shared table.  All
    outputs are partitioned by entity and fiscal year; a re-run writes a new
    version of each.
    """
    job = Job(spark, base)
    t = job.t
    classified = _classify(t.chart_accounts)
    classified = write_small_groups(classified, job.out("bundle/classified_chart"), ["entity_id"])
    tb = write_small_groups(trial_balance(t.ledger_lines, t.opening_balances), job.out("bundle/trial_balance"),
                            ["entity_id", "fiscal_year"]).select(*TB_COLUMNS)
    ctb = st.classified_tb(tb, classified).cache()
    fig = st.statement_figures(ctb).cache()
    keys = ["entity_id", "fiscal_year"]
    outputs = {
        "profit_loss_lines": st.profit_loss_lines(ctb, fig),
        "profit_loss_metrics": st.profit_loss_metrics(fig),
        "balance_sheet_lines": st.balance_sheet_lines(ctb, fig),
        "balance_sheet_metrics": st.balance_sheet_metrics(fig),
        "cash_flow_metrics": st.cash_flow_metrics(fig),
        "ratios": st.ratios(fig),
        "working_capital": st.working_capital(fig),
    }
    has_opening = t.opening_balances.select("entity_id").distinct().withColumn("has_opening", F.lit(True))
    d = st.with_derived(fig)
    bs = st.balance_sheet_metrics(fig).select(*keys, F.col("balanced").alias("bs_balanced"))
    cf = st.cash_flow_metrics(fig).select(*keys, F.col("reconciled").alias("cash_reconciled"))
    status = (
        d.join(has_opening, "entity_id", "left")
        .join(bs, keys)
        .join(cf, keys)
        .select(
            *keys,
            F.coalesce(F.col("has_opening"), F.lit(False)).alias("has_opening"),
            F.col("accounts").cast("bigint").alias("accounts"),
            F.col("unmatched").cast("bigint").alias("unmatched"),
            "revenue", "net_profit", "total_assets", "bs_balanced", "cash_reconciled",
        )
    )
    # Small tables leave most of a cluster idle, so several are written at a time.
    # Only the last one is read again: finding the files of all entity-years takes time.
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(lambda name, df: new_version(dealt_out(df, keys), job.out(f"bundle/{name}"), keys), [*outputs, "status"], [*outputs.values(), status]))
    ctb.unpersist()
    fig.unpersist()
    return read_back(status, versions[-1])


def gl_period_close(spark: SparkSession, base: str) -> DataFrame:
    """The journals that close each fiscal year's income accounts into retained earnings."""
    inp = StatementInputs(spark, base)
    t = inp.job.t
    journals = closing_journals(inp.tb, account_names(t.ledger_lines, t.opening_balances, closing_only=True))
    return write_version(journals, inp.job.out("closing_journals"), ["entity_id", "fiscal_year"])


def group_statements(spark: SparkSession, base: str) -> DataFrame:
    """Profit and loss and balance sheet of all entities together, with the year before beside each year."""
    inp = StatementInputs(spark, base)
    # Both branches read the same trial balance: written once, the ledger is scanned once.
    tb = write_version(inp.tb, inp.job.out("group/trial_balance"), ["fiscal_year"])
    ctb = st.classified_tb(tb, inp.classified)
    return write_version(_group(ctb, st.statement_figures(ctb)), inp.job.out("group/statements"), ["fiscal_year"])


def restate_statements(spark: SparkSession, base: str, extra_rules=COMPANY_RULES) -> DataFrame:
    """Results under a company's own classification rules beside those under the default ones.

    ``extra_rules`` are tried before the default rules and have their form:
    kind (``code_range``, ``code_prefix``, ``account_type``, ``account_name``),
    value, statement, category, sub-category, label, sort order, contra.
    """
    inp = StatementInputs(spark, base)
    chart = _classify(inp.job.t.chart_accounts, [*extra_rules, *CLASSIFICATION_RULES])
    chart = write_version(chart, inp.job.out("restated/chart"), ["financial_statement"])
    tb = write_version(inp.tb, inp.job.out("restated/trial_balance"), ["fiscal_year"])
    keys, figures = ["entity_id", "fiscal_year"], ["revenue", "gross_profit", "net_profit"]
    results = lambda classified: st.profit_loss_metrics(st.statement_figures(st.classified_tb(tb, classified))).select(*keys, *figures)
    default = results(inp.classified).withColumnsRenamed({f: f"default_{f}" for f in figures})
    change = lambda f: (F.col(f) - F.col(f"default_{f}")).cast(TOTAL).alias(f"{f}_change")
    return results(chart).join(default, keys).join(moved_accounts(inp.classified, chart), "entity_id", "left").select(
        *keys, F.coalesce("moved", F.lit(0)).cast("bigint").alias("moved"), *figures, change("gross_profit"), change("net_profit"))
