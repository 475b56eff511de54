"""Closing journals, group statements, restated results and audit checks."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from ledgerlake.operators.classify import classify_accounts
from ledgerlake.operators.controls import account_zscores
from ledgerlake.plans import statements

DAY = dt.date


def test_journal_moves_the_result_into_retained_earnings(spark, data_dir):
    journal = statements.gl_period_close(spark, data_dir).collect()
    sides = defaultdict(Decimal)
    moved = {}
    for r in journal:
        sides[r.entity_id, r.fiscal_year] += r.debit - r.credit
        if r.account_code == "3100":
            moved[r.entity_id, r.fiscal_year] = r.debit - r.credit
    assert journal and set(sides.values()) == {0}
    earnings = {(r.entity_id, r.fiscal_year): r for r in statements.tb_from_gl(spark, data_dir).where("code = '3100'").collect()}
    for (entity, year), r in earnings.items():
        if year == 2025 and (entity, 2024) in earnings:
            before = earnings[entity, 2024]
            assert before.closing_debit - before.closing_credit + moved.get((entity, 2024), 0) == r.opening_debit - r.opening_credit


def test_group_amounts_are_the_sum_of_the_entities(spark, data_dir):
    rows = statements.group_statements(spark, data_dir).collect()
    single = statements.profit_loss_metrics(spark, data_dir).collect()
    for year in (2024, 2025):
        of_year = [r for r in rows if r.fiscal_year == year]
        amount = lambda category: sum(r.amount for r in of_year if r.category == category)
        assert amount("Revenue") == sum(r.revenue for r in single if r.fiscal_year == year)
        result = next(r for r in of_year if r.grouping_label == "Current Year Result")
        assert result.amount == sum(r.net_profit for r in single if r.fiscal_year == year)
    now = {(r.category, r.sub_category, r.grouping_label): r.amount for r in rows if r.fiscal_year == 2024}
    assert {r.prior_amount for r in rows if r.fiscal_year == 2024} == {None}
    assert all(r.prior_amount == now.get((r.category, r.sub_category, r.grouping_label), 0) for r in rows if r.fiscal_year == 2025)


def test_restated_results(spark, data_dir):
    same = statements.restate_statements(spark, data_dir, extra_rules=[]).collect()
    assert same and {(r.moved, r.gross_profit_change, r.net_profit_change) for r in same} == {(0, 0, 0)}
    assert any(r.moved and r.gross_profit_change for r in statements.restate_statements(spark, data_dir).collect())


def test_own_rules_see_every_chart_row_of_a_code(spark):
    chart = spark.createDataFrame([(1, "7000", "Fees", "Revenue"), (1, "7000.0", "Fees", None), (1, "7100", None, None)],
                                  "entity_id long, account_code string, account_name string, account_type string")
    rules = [("account_type", "revenue", "IS", "Revenue", "Sales Revenue", "Fees", 1, False)]
    assert {r.code: r.pl_category for r in classify_accounts(chart, rules).collect()} == {"7000": "Revenue", "7100": None}
