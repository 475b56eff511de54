"""Planning: monthly series and moving-average forecasts, derived budgets,
budget versus actual, scenario projections and receivable/payable ageing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, code_key, nz, safe_ratio
from ledgerlake.functions.rules import BUDGET_FACTORS

SERIES = ["revenue", "expenses", "cash_movement"]
COSTS = ["Cost of Sales", "Operating Expenses", "Finance Costs"]


def _months(first: str, last: str) -> list[dt.date]:
    y, m = int(first[:4]), int(first[5:7])
    ly, lm = int(last[:4]), int(last[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(dt.date(y, m, 1))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


def monthly_series(ledger: DataFrame, classified: DataFrame, first: str = "2024-01-01",
                   last: str = "2025-12-01") -> DataFrame:
    """(entity, month, series, value) for every entity of the ledger, every
    month of the span and the three series, zeros included."""
    months = _months(first, last)
    month = F.trunc("date", "month")
    # On the plain date, so that the scan skips files and row groups outside the span.
    after = (months[-1] + dt.timedelta(days=32)).replace(day=1)
    lines = ledger.where((F.col("date") >= F.lit(months[0])) & (F.col("date") < F.lit(after))).select(
        "entity_id", code_key("account_code").alias("code"), month.alias("month"),
        (nz("debit") - nz("credit")).alias("net"))
    j = lines.join(classified.select("entity_id", "code", "pl_category", "grouping_label"), ["entity_id", "code"])
    agg = j.groupBy("entity_id", "month").agg(
        F.sum(F.when(F.col("pl_category") == "Revenue", -F.col("net"))).alias("revenue"),
        F.sum(F.when(F.col("pl_category").isin(COSTS), F.col("net"))).alias("expenses"),
        F.sum(F.when(F.col("grouping_label") == "Cash & Cash Equivalents", F.col("net"))).alias("cash_movement"),
    )
    long = agg.select("entity_id", "month", F.explode(F.array(*[
        F.struct(F.lit(s).alias("series"), F.col(s).alias("value")) for s in SERIES])).alias("x")).select(
        "entity_id", "month", "x.series", "x.value")
    spine = ledger.select("entity_id").distinct().select(
        "entity_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month")).select(
        "entity_id", "month", F.explode(F.array(*[F.lit(s) for s in SERIES])).alias("series"))
    return spine.join(long, ["entity_id", "month", "series"], "left").select(
        "entity_id", "month", "series", F.coalesce("value", F.lit(0)).cast(TOTAL).alias("value"))


def forecast_sma(series: DataFrame, month: str = "2026-01-01", window: int = 3) -> DataFrame:
    """Next month's forecast = mean of the last ``window`` months."""
    target = F.to_date(F.lit(month))
    recent = series.where((F.col("month") < target) & (F.col("month") >= F.add_months(target, -window)))
    return recent.groupBy("entity_id", "series").agg(
        (F.sum(F.col("value").cast("double")) / window).alias("forecast")).select(
        "entity_id", "series", target.alias("month"), "forecast")


def forecast_backtest(series: DataFrame, start: str = "2024-04-01", end: str = "2025-12-01",
                      window: int = 3) -> DataFrame:
    """One-step moving-average forecast per month scored by mean absolute error.

    The window runs over the aggregated monthly series (24 rows per entity
    and series), never over ledger lines."""
    w = Window.partitionBy("entity_id", "series").orderBy("month").rowsBetween(-window, -1)
    v = F.col("value").cast("double")
    f = series.select("entity_id", "series", "month", v.alias("actual"),
                      (F.sum(v).over(w) / window).alias("forecast"), F.count(v).over(w).alias("n"))
    scored = f.where((F.col("month") >= F.to_date(F.lit(start))) & (F.col("month") <= F.to_date(F.lit(end))))
    err = F.col("forecast") - F.col("actual")
    return scored.groupBy("entity_id", "series").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg(F.abs(err)).alias("mae"),
        F.max_by(err, F.col("month")).alias("last_error"),
    )


def derive_budget(tb: DataFrame, classified: DataFrame, base_year: int = 2024) -> DataFrame:
    """Next-year budget per IS account from base-year actuals and factors."""
    rows = tb.where(F.col("fiscal_year") == base_year).join(
        classified.where(F.col("financial_statement") == "IS"), ["entity_id", "code"])
    cb = F.col("closing_debit") - F.col("closing_credit")
    base = F.when(F.col("pl_category") == "Revenue", -cb).otherwise(cb).cast(TOTAL)
    f = BUDGET_FACTORS
    factor = (F.when(F.col("pl_category") == "Revenue", F.lit(f["Revenue"]))
              .when(F.col("pl_category") == "Cost of Sales", F.lit(f["Cost of Sales"]))
              .when(F.col("grouping_label") == "Salaries & Employee Benefits", F.lit(f["Salaries & Employee Benefits"]))
              .when(F.col("pl_category") == "Operating Expenses", F.lit(f["Operating Expenses"]))
              .when(F.col("pl_category") == "Finance Costs", F.lit(f["Finance Costs"]))).cast("decimal(4,2)")
    return rows.select(
        "entity_id", "code", F.lit(base_year + 1).cast("int").alias("budget_year"), base.alias("base_amount"),
        factor.alias("factor"), F.bround(base * factor, -2).cast(TOTAL).alias("budget_amount"))


def budget_vs_actual(pl_lines: DataFrame, budget_lines: DataFrame, classified: DataFrame) -> DataFrame:
    """Actual P&L lines against budget per entity, fiscal year and line."""
    actual = pl_lines.where(F.col("line_item") != "Income Tax").select(
        "entity_id", "fiscal_year", "line_item", F.col("amount").alias("actual"),
        F.when(F.col("section").isin(COSTS), True).otherwise(False).alias("is_cost_a"))
    b = budget_lines.select("entity_id", F.year("month").cast("int").alias("fiscal_year"),
                            code_key("account_code").alias("code"), nz("budget_amount").alias("amt"))
    bj = b.join(classified.select("entity_id", "code", "pl_category", "grouping_label"), ["entity_id", "code"]).where(
        F.col("pl_category").isNotNull())
    per_label = bj.groupBy("entity_id", "fiscal_year", "pl_category", "grouping_label").agg(
        F.sum("amt").cast(TOTAL).alias("budget"))
    cat = bj.groupBy("entity_id", "fiscal_year").agg(*[
        F.coalesce(F.sum(F.when(F.col("pl_category") == c, F.col("amt"))), F.lit(0)).cast(TOTAL).alias(k)
        for c, k in (("Revenue", "rev"), ("Cost of Sales", "cos"), ("Operating Expenses", "opx"),
                     ("Finance Costs", "fin"))])
    gp = F.col("rev") - F.col("cos")
    ebit = gp - F.col("opx")
    totals = cat.select("entity_id", "fiscal_year", F.explode(F.array(*[
        F.struct(F.lit(name).alias("line_item"), val.cast(TOTAL).alias("budget"), F.lit(cost).alias("is_cost_b"))
        for name, val, cost in (
            ("Total Revenue", F.col("rev"), False), ("Total Cost of Sales", F.col("cos"), True),
            ("Gross Profit", gp, False), ("Total Operating Expenses", F.col("opx"), True), ("EBIT", ebit, False),
            ("Total Finance Costs", F.col("fin"), True), ("Profit Before Tax", ebit - F.col("fin"), False),
            ("Net Profit / (Loss)", ebit - F.col("fin"), False))])).alias("t")).select(
        "entity_id", "fiscal_year", "t.*")
    labels = per_label.select("entity_id", "fiscal_year", F.col("grouping_label").alias("line_item"), "budget",
                              F.col("pl_category").isin(COSTS).alias("is_cost_b"))
    budget = labels.unionByName(totals)
    j = actual.join(budget, ["entity_id", "fiscal_year", "line_item"], "full")
    zero = F.lit(0).cast(TOTAL)
    a, bu = F.coalesce("actual", zero), F.coalesce("budget", zero)
    var = (a - bu).cast(TOTAL)
    is_cost = F.coalesce("is_cost_a", "is_cost_b", F.lit(False))
    pct = safe_ratio(var, bu) * 100.0
    direction = (F.when(is_cost, F.when(var > 0, "Unfavorable").otherwise("Favorable"))
                 .otherwise(F.when(var > 0, "Favorable").otherwise("Unfavorable")))
    return j.select("entity_id", "fiscal_year", "line_item", a.alias("actual"), bu.alias("budget"), var.alias("variance"),
                    pct.alias("pct"), direction.alias("direction"), (F.abs(pct) > 10).alias("material"))


def scenarios(figures: DataFrame, cases: DataFrame, days: float = 90) -> DataFrame:
    """Every entity-year under every scenario case (closed-form projection).

    The result is the full product, one row per entity-year and case.
    """
    d = float(days)
    f = figures.select(
        "entity_id", "fiscal_year", *[F.col(c).cast("double").alias(c) for c in (
            "revenue", "finance_costs", "net_profit", "current_assets", "current_liabilities", "cash", "receivables",
            "payables")])
    j = f.crossJoin(cases)
    rev = F.col("revenue") * (1 + F.col("rev_growth"))
    cogs = rev * F.col("cogs_pct")
    gp = rev - cogs
    ebit = gp - rev * F.col("opex_pct")
    net = ebit - F.col("finance_costs")
    ar = F.col("dso") / d * rev
    ap = F.col("dpo") / d * cogs
    cash_new = F.col("cash") + (F.col("receivables") - ar) + (ap - F.col("payables")) + (net - F.col("net_profit"))
    den = F.col("current_liabilities") - F.col("payables") + ap
    num = F.col("current_assets") - F.col("receivables") + ar + cash_new - F.col("cash")
    return j.select("entity_id", "fiscal_year", "scenario", rev.alias("revenue"), gp.alias("gross_profit"),
                    ebit.alias("ebit"), net.alias("net_profit"), cash_new.alias("cash"),
                    F.when(den == 0, F.lit(0.0)).otherwise(num / den).alias("current_ratio"))


def outstanding_items(items: DataFrame, as_of: str) -> DataFrame:
    """Invoices with something left to pay at ``as_of``: ``entity_id, ledger, party, out, days`` past due (negative: still to come)."""
    asof = F.to_date(F.lit(as_of))
    out = (F.col("amount") - nz("paid_amount")).cast(TOTAL)
    return items.where(F.col("invoice_date") <= asof).select(
        "entity_id", "ledger", F.upper(F.trim("party_id")).alias("party"), out.alias("out"),
        F.datediff(asof, F.coalesce("due_date", "invoice_date")).alias("days")).where(F.col("out") != 0)


def ageing(items: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """Outstanding AR/AP per (entity, ledger, party) in due-date buckets."""
    rows = outstanding_items(items, as_of)
    buckets = [("not_due", F.col("days") <= 0), ("d1_30", (F.col("days") >= 1) & (F.col("days") <= 30)),
               ("d31_60", (F.col("days") >= 31) & (F.col("days") <= 60)),
               ("d61_90", (F.col("days") >= 61) & (F.col("days") <= 90)), ("d90_plus", F.col("days") > 90)]
    zero = F.lit(0).cast(TOTAL)
    agg = rows.groupBy("entity_id", "ledger", "party").agg(
        *[F.coalesce(F.sum(F.when(c, F.col("out"))), zero).cast(TOTAL).alias(n) for n, c in buckets],
        F.sum("out").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("items"))
    return agg.select("entity_id", "ledger", "party", *[n for n, _ in buckets], "total", "items")



def cash_outlook(items: DataFrame, start: DataFrame, as_of: str, weeks: int) -> DataFrame:
    """Bank balance of every entity with open invoices, week by week, as they fall due.

    ``start`` has each entity's balance at ``as_of``.  Overdue invoices count in
    week 1, those due after the last week in one further row.
    """
    due = F.least(F.greatest(F.ceil(-F.col("days") / 7), F.lit(1)), F.lit(weeks + 1)).cast("int")
    side = lambda ledger: F.coalesce(F.sum(F.when(F.col("ledger") == ledger, F.col("out"))), F.lit(0)).cast(TOTAL)
    sums = outstanding_items(items, as_of).groupBy("entity_id", due.alias("week")).agg(side("AR").alias("receipts"), side("AP").alias("payments"))
    spine = sums.select("entity_id").distinct().join(start, "entity_id", "left").select("*", F.explode(F.sequence(F.lit(1), F.lit(weeks + 1))).alias("week"))
    rows = spine.join(sums, ["entity_id", "week"], "left").fillna(0, ["receipts", "payments", "start"])
    so_far = Window.partitionBy("entity_id").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = (F.col("start") + F.sum(F.col("receipts") - F.col("payments")).over(so_far)).cast(TOTAL)
    end = F.when(F.col("week") <= weeks, F.date_add(F.to_date(F.lit(as_of)), F.col("week") * 7))
    return rows.select("entity_id", "week", end.alias("week_end"), "receipts", "payments", balance.alias("balance"), (balance < 0).alias("shortfall"))
