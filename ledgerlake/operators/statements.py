"""Financial statements from a classified trial balance.

The classified trial balance (one row per entity, fiscal year and account)
is aggregated once into ``statement_figures`` — every total the statements,
ratios and checks need, as conditional sums in a single ``groupBy``.  P&L,
balance sheet, cash flow, ratios and working capital are then projections of
that one row per entity-year; statement line layouts aggregate the same
small frame by label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, safe_ratio

CASH = "Cash & Cash Equivalents"
COST_CATEGORIES = ["Cost of Sales", "Operating Expenses", "Finance Costs"]


def classified_tb(tb: DataFrame, classified: DataFrame) -> DataFrame:
    """Trial balance rows with their classification (null when the code is
    missing from the chart) and ob / cb / mv nets."""
    cb = (F.col("closing_debit") - F.col("closing_credit")).cast(TOTAL)
    ob = (F.col("opening_debit") - F.col("opening_credit")).cast(TOTAL)
    return tb.join(classified, ["entity_id", "code"], "left").select(
        "*", cb.alias("cb"), ob.alias("ob"), (cb - ob).cast(TOTAL).alias("mv")
    )


def _s(value: str, cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast(TOTAL)


def _n(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def statement_figures(ctb: DataFrame) -> DataFrame:
    """Every statement total per (entity_id, fiscal_year) in one aggregation."""
    pl = F.col("pl_category")
    bs = F.col("bs_category")
    sub = F.col("bs_sub_category")
    label = F.col("grouping_label")
    return ctb.groupBy("entity_id", "fiscal_year").agg(
        F.count(F.lit(1)).alias("accounts"),
        _n(F.col("rule_no").isNull()).alias("unmatched"),
        (-_s("cb", pl == "Revenue")).cast(TOTAL).alias("revenue"),
        _s("cb", pl == "Cost of Sales").alias("cogs"),
        _s("cb", pl == "Operating Expenses").alias("opex"),
        _s("cb", (pl == "Operating Expenses") & (F.col("pl_sub_category") == "Depreciation & Amortisation")).alias("depreciation"),
        _s("cb", pl == "Finance Costs").alias("finance_costs"),
        _s("cb", (bs == "Assets") & (sub == "Current Assets")).alias("current_assets"),
        _s("cb", (bs == "Assets") & (sub == "Non-Current Assets")).alias("non_current_assets"),
        (-_s("cb", (bs == "Liabilities") & (sub == "Current Liabilities"))).cast(TOTAL).alias("current_liabilities"),
        (-_s("cb", (bs == "Liabilities") & (sub == "Non-Current Liabilities"))).cast(TOTAL).alias("non_current_liabilities"),
        (-_s("cb", bs == "Equity")).cast(TOTAL).alias("equity_book"),
        _s("cb", bs == "Assets").alias("assets_all"),
        (-_s("cb", bs == "Liabilities")).cast(TOTAL).alias("liabilities_all"),
        (-_s("cb", F.col("financial_statement") == "IS")).cast(TOTAL).alias("result"),
        _s("cb", label == CASH).alias("cash"),
        _s("ob", label == CASH).alias("opening_cash"),
        _s("cb", label == "Inventories").alias("inventories"),
        _s("cb", label == "Trade Receivables").alias("receivables"),
        (-_s("cb", label == "Trade Payables")).cast(TOTAL).alias("payables"),
        _s("ob", label == "Trade Receivables").alias("ar_opening"),
        _s("mv", label == "Trade Receivables").alias("ar_movement"),
        _n(label == "Trade Receivables").alias("ar_accounts"),
        _s("cb", label == "Trade Payables").alias("ap_cb"),
        _s("ob", label == "Trade Payables").alias("ap_ob"),
        _s("mv", label == "Trade Payables").alias("ap_mv"),
        _n(label == "Trade Payables").alias("ap_accounts"),
        _s("mv", label == "Depreciation & Amortisation").alias("dep_mv"),
        _s("mv", (sub == "Current Assets") & (F.coalesce(label, F.lit("")) != CASH)).alias("wc_assets_mv"),
        _s("mv", sub == "Current Liabilities").alias("wc_liab_mv"),
        _s("mv", label.contains("Property, Plant & Equipment") & ~F.col("is_contra")).alias("ppe_mv"),
        _s("mv", sub == "Non-Current Liabilities").alias("ncl_mv"),
        _s("mv", (bs == "Equity") & (F.coalesce(sub, F.lit("")) != "Retained Earnings")).alias("equity_mv"),
    )


def _pl_columns() -> dict[str, Column]:
    gp = F.col("revenue") - F.col("cogs")
    ebit = gp - F.col("opex")
    ebitda = gp - (F.col("opex") - F.col("depreciation"))
    pbt = ebit - F.col("finance_costs")
    return {
        "gross_profit": gp.cast(TOTAL),
        "ebitda": ebitda.cast(TOTAL),
        "ebit": ebit.cast(TOTAL),
        "pbt": pbt.cast(TOTAL),
        "net_profit": pbt.cast(TOTAL),
    }


def with_derived(fig: DataFrame) -> DataFrame:
    """Figures plus derived P&L, balance-sheet and cash-flow results."""
    f = fig.withColumns(_pl_columns())
    f = f.withColumns({
        "total_assets": (F.col("current_assets") + F.col("non_current_assets")).cast(TOTAL),
        "total_liabilities": (F.col("current_liabilities") + F.col("non_current_liabilities")).cast(TOTAL),
        "total_equity": (F.col("equity_book") + F.col("net_profit")).cast(TOTAL),
        "cfo": (F.col("net_profit") + F.col("dep_mv") - F.col("wc_assets_mv") - F.col("wc_liab_mv")).cast(TOTAL),
        "cfi": (-F.col("ppe_mv")).cast(TOTAL),
        "cff": (-F.col("ncl_mv") - F.col("equity_mv")).cast(TOTAL),
    })
    return f.withColumns({
        "bs_difference": (F.col("total_assets") - (F.col("total_liabilities") + F.col("total_equity"))).cast(TOTAL),
        "net_change": (F.col("cfo") + F.col("cfi") + F.col("cff")).cast(TOTAL),
    })


def profit_loss_metrics(fig: DataFrame) -> DataFrame:
    f = with_derived(fig)

    def pct(c):
        return safe_ratio(c, "revenue") * 100.0

    return f.select(
        "entity_id", "fiscal_year", "revenue", "cogs", "gross_profit", "opex", "depreciation",
        "ebitda", "ebit", "finance_costs", "pbt", F.lit(0).cast(TOTAL).alias("tax"), "net_profit",
        pct("gross_profit").alias("gross_margin"), pct("ebitda").alias("ebitda_margin"),
        pct("ebit").alias("ebit_margin"), pct("net_profit").alias("net_margin"),
    )


def balance_sheet_metrics(fig: DataFrame, tolerance: float = 0.01) -> DataFrame:
    f = with_derived(fig)
    return f.select(
        "entity_id", "fiscal_year", "current_assets", "non_current_assets", "total_assets",
        "current_liabilities", "non_current_liabilities", "total_liabilities", "total_equity",
        F.col("bs_difference").alias("difference"),
        (F.abs("bs_difference") <= tolerance).alias("balanced"),
    )


def cash_flow_metrics(fig: DataFrame, tolerance: float = 0.01) -> DataFrame:
    f = with_derived(fig)
    diff = (F.col("net_change") - (F.col("cash") - F.col("opening_cash"))).cast(TOTAL)
    return f.select(
        "entity_id", "fiscal_year", "cfo", "cfi", "cff", "net_change", "opening_cash",
        F.col("cash").alias("closing_cash"), diff.alias("difference"),
        (F.abs(diff) <= tolerance).alias("reconciled"),
    )


def bs_equation(fig: DataFrame, tolerance: float = 0.01) -> DataFrame:
    diff = (F.col("assets_all") - (F.col("liabilities_all") + F.col("equity_book") + F.col("result"))).cast(TOTAL)
    return fig.select(
        "entity_id", "fiscal_year", F.col("assets_all").alias("assets"),
        F.col("liabilities_all").alias("liabilities"), F.col("equity_book").alias("equity"), "result",
        diff.alias("difference"), (F.abs(diff) <= tolerance).alias("balanced"),
        F.col("unmatched").cast("bigint").alias("unclassified"),
    )


def ratio_columns(days: float = 90) -> dict[str, Column]:
    d = F.lit(float(days))
    return {
        "current_ratio": safe_ratio("current_assets", "current_liabilities"),
        "quick_ratio": safe_ratio(F.col("current_assets") - F.col("inventories"), F.col("current_liabilities")),
        "cash_ratio": safe_ratio("cash", "current_liabilities"),
        "gross_margin": safe_ratio("gross_profit", "revenue"),
        "ebit_margin": safe_ratio("ebit", "revenue"),
        "ebitda_margin": safe_ratio("ebitda", "revenue"),
        "net_margin": safe_ratio("net_profit", "revenue"),
        "roa": safe_ratio("net_profit", "total_assets"),
        "roe": safe_ratio("net_profit", "total_equity"),
        "asset_turnover": safe_ratio("revenue", "total_assets"),
        "inventory_turnover": safe_ratio("cogs", "inventories"),
        "dso": safe_ratio("receivables", "revenue") * d,
        "dpo": safe_ratio("payables", "cogs") * d,
        "dio": safe_ratio("inventories", "cogs") * d,
        "debt_ratio": safe_ratio("total_liabilities", "total_assets"),
        "debt_to_equity": safe_ratio("total_liabilities", "total_equity"),
        "interest_coverage": safe_ratio("ebit", "finance_costs"),
    }


def ratios(fig: DataFrame, days: float = 90) -> DataFrame:
    f = with_derived(fig).withColumns(ratio_columns(days))
    f = f.withColumn("ccc", F.col("dio") + F.col("dso") - F.col("dpo"))
    return f.select(
        "entity_id", "fiscal_year", "current_ratio", "quick_ratio", "cash_ratio", "gross_margin",
        "ebit_margin", "ebitda_margin", "net_margin", "roa", "roe", "asset_turnover",
        "inventory_turnover", "dso", "dpo", "ccc", "debt_ratio", "debt_to_equity", "interest_coverage",
    )


def working_capital(fig: DataFrame, days: float = 90) -> DataFrame:
    f = with_derived(fig).withColumns(ratio_columns(days))
    return f.select(
        "entity_id", "fiscal_year", "current_assets", "current_liabilities",
        (F.col("current_assets") - F.col("current_liabilities")).cast(TOTAL).alias("nwc"),
        "current_ratio", "quick_ratio", "dso", "dpo", "dio",
        (F.col("dio") + F.col("dso") - F.col("dpo")).alias("ccc"),
    )


def ar_ap_summary(fig: DataFrame) -> DataFrame:
    """Receivable and payable control balances and movement per entity-year."""
    rows = F.array(
        F.struct(
            F.lit("AR").alias("ledger"), F.col("ar_opening").alias("opening"), F.col("receivables").alias("balance"),
            F.col("ar_movement").alias("movement"), F.col("ar_accounts").alias("accounts"),
        ),
        F.struct(
            F.lit("AP").alias("ledger"), F.abs("ap_ob").cast(TOTAL).alias("opening"), F.abs("ap_cb").cast(TOTAL).alias("balance"),
            (-F.col("ap_mv")).cast(TOTAL).alias("movement"), F.col("ap_accounts").alias("accounts"),
        ),
    )
    return fig.select("entity_id", "fiscal_year", F.explode(rows).alias("r")).select(
        "entity_id", "fiscal_year", "r.ledger", "r.opening", "r.balance", "r.movement",
        F.col("r.accounts").cast("bigint").alias("accounts"),
    )


def _label_amounts(ctb: DataFrame) -> DataFrame:
    """P&L amount per (entity, year, pl_category, grouping_label)."""
    sign = F.when(F.col("pl_category") == "Revenue", F.lit(-1)).otherwise(F.lit(1))
    return (
        ctb.where(F.col("pl_category").isNotNull())
        .groupBy("entity_id", "fiscal_year", "pl_category", "grouping_label")
        .agg(F.sum("cb").alias("cb"))
        .select("entity_id", "fiscal_year", "pl_category", "grouping_label",
                (F.col("cb") * sign).cast(TOTAL).alias("amount"))
    )


_PL_BLOCKS = {"Revenue": 0, "Cost of Sales": 2, "Operating Expenses": 5, "Finance Costs": 8}


def profit_loss_lines(ctb: DataFrame, fig: DataFrame) -> DataFrame:
    """P&L statement lines in statement order per entity-year."""
    block = F.create_map(*[x for k, v in _PL_BLOCKS.items() for x in (F.lit(k), F.lit(v))])
    labels = _label_amounts(ctb).select(
        "entity_id", "fiscal_year", F.element_at(block, F.col("pl_category")).alias("block"),
        F.col("pl_category").alias("section"), F.col("grouping_label").alias("line_item"), "amount",
        F.lit(1).alias("level"),
    )
    f = with_derived(fig)
    fixed = [
        (1, "Revenue", "Total Revenue", "revenue"),
        (3, "Cost of Sales", "Total Cost of Sales", "cogs"),
        (4, "Result", "Gross Profit", "gross_profit"),
        (6, "Operating Expenses", "Total Operating Expenses", "opex"),
        (7, "Result", "EBIT", "ebit"),
        (9, "Finance Costs", "Total Finance Costs", "finance_costs"),
        (10, "Result", "Profit Before Tax", "pbt"),
        (11, "Result", "Income Tax", None),
        (12, "Result", "Net Profit / (Loss)", "net_profit"),
    ]
    totals = f.select(
        "entity_id", "fiscal_year",
        F.explode(F.array(*[
            F.struct(F.lit(b).alias("block"), F.lit(sec).alias("section"), F.lit(item).alias("line_item"),
                     (F.col(c) if c else F.lit(0)).cast(TOTAL).alias("amount"), F.lit(0).alias("level"))
            for b, sec, item, c in fixed
        ])).alias("t"),
    ).select("entity_id", "fiscal_year", "t.*")
    lines = labels.unionByName(totals)
    w = Window.partitionBy("entity_id", "fiscal_year").orderBy("block", "line_item")
    return lines.select(
        "entity_id", "fiscal_year", F.row_number().over(w).cast("int").alias("line_no"),
        "section", "line_item", "amount", F.col("level").cast("int").alias("level"),
    )


_BS_CATEGORIES = {"Assets": 0, "Liabilities": 1, "Equity": 2}


def balance_sheet_lines(ctb: DataFrame, fig: DataFrame) -> DataFrame:
    """Balance-sheet lines by category, sub-category and label per entity-year."""
    cat_order = F.create_map(*[x for k, v in _BS_CATEGORIES.items() for x in (F.lit(k), F.lit(v))])
    sign = F.when(F.col("bs_category") == "Assets", F.lit(1)).otherwise(F.lit(-1))
    bs = ctb.where(F.col("bs_category").isin(list(_BS_CATEGORIES)))
    lab = bs.groupBy("entity_id", "fiscal_year", "bs_category", "bs_sub_category", "grouping_label").agg(
        (F.sum("cb") * F.first(sign)).cast(TOTAL).alias("amount"), F.min("sort_order").alias("lab_sort"),
    )
    subw = Window.partitionBy("entity_id", "fiscal_year", "bs_category", "bs_sub_category")
    lab = lab.withColumn("sub_sort", F.min("lab_sort").over(subw))

    def key(cat, part, ss, sn, kind, ls, ln):
        # Sort key: category, part (sub-categories / profit / total), sub-category
        # order, sub-category name, label-or-total, label order, label name.
        return F.struct(cat.cast("int").alias("k1"), F.lit(part).alias("k2"), ss.cast("int").alias("k3"),
                        sn.cast("string").alias("k4"), F.lit(kind).alias("k5"), ls.cast("int").alias("k6"),
                        ln.cast("string").alias("k7"))

    empty_s, zero = F.lit(""), F.lit(0)
    label_lines = lab.select(
        "entity_id", "fiscal_year", "bs_category", F.col("grouping_label").alias("line_item"), "amount",
        F.lit(2).alias("level"),
        key(F.element_at(cat_order, F.col("bs_category")), 0, F.col("sub_sort"), F.col("bs_sub_category"), 0,
            F.col("lab_sort"), F.col("grouping_label")).alias("k"),
    )
    sub_lines = lab.groupBy("entity_id", "fiscal_year", "bs_category", "bs_sub_category").agg(
        F.sum("amount").cast(TOTAL).alias("amount"), F.min("sub_sort").alias("sub_sort"),
    ).select(
        "entity_id", "fiscal_year", "bs_category",
        F.concat(F.lit("Total "), F.coalesce(F.col("bs_sub_category"), F.lit(""))).alias("line_item"),
        "amount", F.lit(1).alias("level"),
        key(F.element_at(cat_order, F.col("bs_category")), 0, F.col("sub_sort"), F.col("bs_sub_category"), 1,
            zero, empty_s).alias("k"),
    )
    f = with_derived(fig)
    def fixed_line(cat, item, amount, level, k):
        return F.struct(F.lit(cat).cast("string").alias("bs_category"), F.lit(item).alias("line_item"),
                        amount.cast(TOTAL).alias("amount"), F.lit(level).alias("level"), k.alias("k"))

    fixed = f.select(
        "entity_id", "fiscal_year",
        F.explode(F.array(
            fixed_line("Assets", "Total Assets", F.col("assets_all"), 0,
                       key(F.lit(0), 2, zero, empty_s, 0, zero, empty_s)),
            fixed_line("Liabilities", "Total Liabilities", F.col("liabilities_all"), 0,
                       key(F.lit(1), 2, zero, empty_s, 0, zero, empty_s)),
            fixed_line("Equity", "Current Year Profit", F.col("net_profit"), 2,
                       key(F.lit(2), 1, zero, empty_s, 0, zero, empty_s)),
            fixed_line("Equity", "Total Equity", F.col("equity_book") + F.col("net_profit"), 0,
                       key(F.lit(2), 2, zero, empty_s, 0, zero, empty_s)),
            fixed_line(None, "Total Liabilities and Equity",
                       F.col("liabilities_all") + F.col("equity_book") + F.col("net_profit"), 0,
                       key(F.lit(3), 0, zero, empty_s, 0, zero, empty_s)),
        )).alias("t"),
    ).select("entity_id", "fiscal_year", "t.bs_category", "t.line_item", "t.amount", "t.level", "t.k")
    lines = label_lines.unionByName(sub_lines).unionByName(fixed)
    w = Window.partitionBy("entity_id", "fiscal_year").orderBy("k")
    return lines.select(
        "entity_id", "fiscal_year", F.row_number().over(w).cast("int").alias("line_no"), "bs_category",
        "line_item", "amount", F.col("level").cast("int").alias("level"),
    )


def largest_cost(ctb: DataFrame, fig: DataFrame) -> DataFrame:
    """Largest cost line per entity-year and its share of revenue."""
    costs = _label_amounts(ctb).where(F.col("pl_category").isin(COST_CATEGORIES))
    w = Window.partitionBy("entity_id", "fiscal_year").orderBy(F.col("amount").desc(), F.col("grouping_label"))
    top = costs.withColumn("rk", F.row_number().over(w)).where("rk = 1")
    return top.join(fig.select("entity_id", "fiscal_year", "revenue"), ["entity_id", "fiscal_year"]).select(
        "entity_id", "fiscal_year", F.col("grouping_label").alias("line_item"), "amount",
        (safe_ratio("amount", "revenue") * 100.0).alias("pct_of_revenue"),
    )
