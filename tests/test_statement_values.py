"""Statements of one small company, compared with figures worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake.plans import planning, statements

ACCOUNTS = {"1010": "Bank", "1100": "Receivables", "1200": "Stock", "1500": "Machine", "2000": "Suppliers", "2200": "Loan", "3000": "Capital",
            "4000": "Sales", "5000": "Goods sold", "5200": "Rent", "5400": "Depreciation", "5700": "Interest"}
OPENING = {"1010": 500, "1100": 100, "1200": 200, "1500": 400, "2000": -150, "2200": -300, "3000": -750}
#: Postings of 2024: what is debited, what is credited, and how much.
POSTED = [("1100", "4000", 1000), ("1010", "1100", 700), ("5000", "1200", 150), ("1200", "2000", 250), ("2000", "1010", 200), ("5200", "1010", 120), ("5400", "1500", 80), ("5700", "1010", 30), ("2200", "1010", 100)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("company")

    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")

    table("chart_accounts", [(1, c, n, None) for c, n in ACCOUNTS.items()], "entity_id long, account_code string, account_name string, account_type string")
    table("opening_balances", [(1, c, ACCOUNTS[c], Decimal(max(v, 0)), Decimal(max(-v, 0))) for c, v in OPENING.items()], "entity_id long, account_code string, account_name string, opening_debit decimal(18,2), opening_credit decimal(18,2)")
    lines = [(1, c, dt.date(2024, 6, 1), Decimal(v) if i == 0 else None, Decimal(v) if i else None) for *sides, v in POSTED for i, c in enumerate(sides)]
    table("ledger_lines", [(i, *line) for i, line in enumerate(lines)], "row_id long, entity_id long, account_code string, date date, debit decimal(18,2), credit decimal(18,2)")
    return str(path)


def of_2024(df):
    return df.where("fiscal_year = 2024").first().asDict()


def test_metrics_and_ratios(spark, base):
    # Bank 750, receivables 400, stock 300, machine 320; suppliers 200, loan 200; profit 1000 - 150 - 200 - 30 = 620.
    profit = of_2024(statements.profit_loss_metrics(spark, base))
    assert [profit[c] for c in ("revenue", "gross_profit", "ebitda", "ebit", "net_profit")] == [1000, 850, 730, 650, 620]
    sheet = of_2024(statements.balance_sheet_metrics(spark, base))
    assert [sheet[c] for c in ("current_assets", "total_assets", "current_liabilities", "total_liabilities", "total_equity", "balanced")] == [1450, 1770, 200, 400, 1370, True]
    want = {"current_ratio": 7.25, "quick_ratio": 5.75, "cash_ratio": 3.75, "gross_margin": 0.85, "ebit_margin": 0.65, "ebitda_margin": 0.73, "net_margin": 0.62, "roa": 620 / 1770, "roe": 620 / 1370,
            "asset_turnover": 1000 / 1770, "inventory_turnover": 0.5, "dso": 36, "dpo": 120, "ccc": 180 + 36 - 120, "debt_ratio": 400 / 1770, "debt_to_equity": 400 / 1370, "interest_coverage": 650 / 30}
    ratios = of_2024(statements.ratios(spark, base))
    assert {k: ratios[k] for k in want} == pytest.approx(want)
    capital = of_2024(statements.working_capital(spark, base))
    assert capital["nwc"] == 1250 and capital["dio"] == 180


def test_cash_flow_and_control_accounts(spark, base):
    cash = of_2024(statements.cash_flow_metrics(spark, base))
    assert (cash["opening_cash"], cash["closing_cash"]) == (500, 750)
    accounts = {r.ledger: (r.opening, r.balance, r.movement) for r in statements.ar_ap_summary(spark, base).where("fiscal_year = 2024").collect()}
    assert accounts == {"AR": (100, 400, 300), "AP": (150, 200, 50)}


def test_statement_lines_stand_in_order(spark, base):
    lines = statements.profit_loss_lines(spark, base).where("fiscal_year = 2024").orderBy("line_no").collect()
    assert [(r.line_item, int(r.amount)) for r in lines if r.level == 0] == [
        ("Total Revenue", 1000), ("Total Cost of Sales", 150), ("Gross Profit", 850), ("Total Operating Expenses", 200), ("EBIT", 650), ("Total Finance Costs", 30),
        ("Profit Before Tax", 620), ("Income Tax", 0), ("Net Profit / (Loss)", 620)]
    assert [r.line_item for r in lines if r.level == 1] == ["Sales Revenue", "Cost of Goods Sold", "Depreciation & Amortisation", "Rent & Occupancy", "Interest Expense"]
    sheet = {r.line_item: int(r.amount) for r in statements.balance_sheet_lines(spark, base).where("fiscal_year = 2024").collect()}
    assert {k: sheet[k] for k in ("Total Assets", "Total Liabilities", "Total Equity", "Trade Payables")} == {"Total Assets": 1770, "Total Liabilities": 400, "Total Equity": 1370, "Trade Payables": 200}


def test_monthly_figures_and_forecasts(spark, base):
    series = {(r.month.isoformat(), r.series): int(r.value) for r in planning.monthly_series(spark, base).where("value <> 0").collect()}
    assert series == {("2024-06-01", "revenue"): 1000, ("2024-06-01", "expenses"): 380, ("2024-06-01", "cash_movement"): 250}
    errors = {r.series: (r.months, r.mae, r.last_error) for r in planning.forecast_backtest(spark, base).collect()}
    assert errors["revenue"] == (21, pytest.approx((1000 + 3 * 1000 / 3) / 21), 0)
