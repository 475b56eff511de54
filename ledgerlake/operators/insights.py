"""Rule-based findings, period-close checklist and KPI rows per entity-year.

Every rule family is one projection of the wide entity-year figures: an
array of optional finding structs, exploded and filtered.  No shuffle beyond
the figures themselves; the data-quality suppression for entities without
opening balances is a flag column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.rules import CLOSE_CHECKLIST_ITEMS, SEVERITY_ORDER
from ledgerlake.operators.statements import ratio_columns, with_derived

FINDING = "struct<rule:string,severity:string,category:string,value:double>"


def wide_figures(fig: DataFrame, has_opening: DataFrame, days: float = 90) -> DataFrame:
    """Figures + derived results + ratios + has_opening per entity-year."""
    f = with_derived(fig).withColumns(ratio_columns(days))
    f = f.withColumn("ccc", F.col("dio") + F.col("dso") - F.col("dpo"))
    f = f.withColumn("gross_margin_pct", F.when(F.col("revenue") == 0, F.lit(0.0)).otherwise(
        F.col("gross_profit").cast("double") / F.col("revenue").cast("double") * 100.0))
    return f.join(has_opening, "entity_id", "left").withColumn(
        "has_opening", F.coalesce("has_opening", F.lit(False)))


def _finding(cond: Column, rule: str, severity, category: str, value: Column) -> Column:
    sev = severity if isinstance(severity, Column) else F.lit(severity)
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), sev.alias("severity"), F.lit(category).alias("category"),
                                 value.cast("double").alias("value")))


def _explode(w: DataFrame, findings: list[Column]) -> DataFrame:
    arr = F.filter(F.array(*findings), lambda x: x.isNotNull())
    return w.select("entity_id", "fiscal_year", F.explode(arr).alias("f")).select(
        "entity_id", "fiscal_year", "f.rule", "f.severity", "f.category", "f.value")


def liquidity(w: DataFrame) -> DataFrame:
    cr, qr = F.col("current_ratio"), F.col("quick_ratio")
    sev = F.when(cr < 1.0, "CRITICAL").when(cr < 1.5, "WATCH").otherwise("POSITIVE")
    return _explode(w.where("has_opening"), [
        _finding(F.lit(True), "current_ratio", sev, "Liquidity", cr),
        _finding((qr < 0.5) & (cr >= -0.5), "quick_ratio", "WARNING", "Liquidity", qr),
    ])


def profitability(w: DataFrame) -> DataFrame:
    np_, gm = F.col("net_profit"), F.col("gross_margin_pct")
    rev, opex = F.col("revenue"), F.col("opex")
    margin = F.when((gm > 40) & (np_ < 0), F.struct(F.lit("margin_but_loss").alias("rule"), F.lit("WARNING").alias("severity"),
                                                   F.lit("Profitability").alias("category"), gm.alias("value"))).when(
        gm > 40, F.struct(F.lit("healthy_margin").alias("rule"), F.lit("POSITIVE").alias("severity"),
                          F.lit("Profitability").alias("category"), gm.alias("value")))
    return _explode(w, [
        _finding(np_ < 0, "net_loss", "CRITICAL", "Profitability", np_),
        margin,
        _finding((rev != 0) & (opex > rev), "opex_exceeds_revenue", "CRITICAL", "Profitability",
                 F.when(rev != 0, opex.cast("double") / rev.cast("double"))),
    ])


def working_capital_findings(w: DataFrame) -> DataFrame:
    dpo, dso, dio, ccc = F.col("dpo"), F.col("dso"), F.col("dio"), F.col("ccc")
    return _explode(w.where("has_opening"), [
        _finding(dpo > 90, "dpo", F.when(dpo > 365, "CRITICAL").otherwise("WARNING"), "Working Capital", dpo),
        _finding(dso > 60, "dso", "WARNING", "Working Capital", dso),
        _finding(dio > 120, "dio", "WARNING", "Working Capital", dio),
        _finding((ccc < 0) & (dpo > 90), "negative_ccc", "WARNING", "Working Capital", ccc),
    ])


def cash(w: DataFrame) -> DataFrame:
    nc = F.col("net_change").cast("double")
    burn = -nc
    closing = F.col("opening_cash").cast("double") + nc
    runway = F.when(burn != 0, closing / burn)
    cfo, cfi = F.col("cfo"), F.col("cfi")
    return _explode(w.where("has_opening"), [
        _finding(nc < 0, "cash_burn", F.when(runway < 1, "CRITICAL").otherwise("WARNING"), "Cash", runway),
        _finding((cfo > 0) & (F.col("net_profit") < 0), "cfo_despite_loss", "INFO", "Cash", cfo),
        _finding((cfi < 0) & (F.abs(cfi) > F.abs(cfo)), "investing_exceeds_cfo", "WARNING", "Cash", cfi),
    ])


def data_quality(w: DataFrame) -> DataFrame:
    return _explode(w, [
        _finding(~F.col("has_opening"), "withheld", "INFO", "Data Quality", F.lit(None)),
        _finding(F.col("bs_difference") != 0, "bs_difference", "CRITICAL", "Data Quality", F.col("bs_difference")),
    ])


def ranked_insights(w: DataFrame) -> DataFrame:
    allf = (profitability(w).unionByName(liquidity(w)).unionByName(working_capital_findings(w))
            .unionByName(cash(w)).unionByName(data_quality(w)))
    order = F.create_map(*[x for i, s in enumerate(SEVERITY_ORDER) for x in (F.lit(s), F.lit(i))])
    win = Window.partitionBy("entity_id", "fiscal_year").orderBy(F.element_at(order, F.col("severity")), "category", "rule")
    return allf.withColumn("rank", F.row_number().over(win).cast("int"))


def insight_counts(insights: DataFrame, entity_years: DataFrame) -> DataFrame:
    grid = entity_years.select("entity_id", "fiscal_year", F.explode(F.array(*[F.lit(s) for s in SEVERITY_ORDER])).alias(
        "severity"))
    counts = insights.groupBy("entity_id", "fiscal_year", "severity").agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, ["entity_id", "fiscal_year", "severity"], "left").select(
        "entity_id", "fiscal_year", "severity", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def close_checklist(entity_years: DataFrame, flags: DataFrame) -> DataFrame:
    """14 items per entity-year; ``flags`` holds per entity-year booleans:
    has_bank, bank_reconciled, ar_ok, ap_ok, has_depreciation, has_suspense,
    tb_balanced, fs_ok."""
    f = entity_years.join(flags, ["entity_id", "fiscal_year"], "left")

    def b(c):
        return F.coalesce(F.col(c), F.lit(False))

    status = {
        "Bank Reconciliation": F.when(~b("has_bank"), "Pending").when(~b("bank_reconciled"), "Exception").otherwise("Completed"),
        "Accounts Receivable Reconciliation": F.when(b("ar_ok"), "Completed").otherwise("Exception"),
        "Accounts Payable Reconciliation": F.when(b("ap_ok"), "Completed").otherwise("Exception"),
        "Depreciation": F.when(b("has_depreciation"), "Completed").otherwise("Pending"),
        "Suspense Account Clearance": F.when(b("has_suspense"), "Exception").otherwise("Completed"),
        "Trial Balance Review": F.when(b("tb_balanced"), "Completed").otherwise("Exception"),
        "Financial Statement Review": F.when(b("fs_ok"), "Completed").otherwise("Exception"),
    }
    items = F.array(*[F.struct(F.lit(i).alias("item"), status.get(i, F.lit("Pending")).alias("status"))
                      for i in CLOSE_CHECKLIST_ITEMS])
    return f.select("entity_id", "fiscal_year", F.explode(items).alias("x")).select(
        "entity_id", "fiscal_year", "x.item", "x.status")
