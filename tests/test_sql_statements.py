import os

import duckdb
import pytest

from ledgerlake.plans import statements
from ledgerlake.plans.statements_sql import LEDGER_SUMMARY_SQL, TRIAL_BALANCE_SQL


def _duck(base, sql):
    con = duckdb.connect()
    for t in ("ledger_lines", "opening_balances", "chart_accounts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return {tuple(r) for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_trial_balance_and_summary_match_sql(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tb = statements.tb_from_gl(spark, base)
    assert {tuple(r) for r in tb.collect()} == _duck(base, TRIAL_BALANCE_SQL)
    gs = statements.gl_summary(spark, base)
    assert {tuple(r) for r in gs.collect()} == _duck(base, LEDGER_SUMMARY_SQL)


def test_profit_loss_metrics_match_sql(spark):
    from ledgerlake.plans.statements_sql import PROFIT_LOSS_METRICS_SQL

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")

    def rounded(rows):
        return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}

    got = rounded(statements.profit_loss_metrics(spark, base).collect())
    assert got == rounded(_duck(base, PROFIT_LOSS_METRICS_SQL))


def test_balance_sheet_and_cash_flow_match_sql(spark):
    from ledgerlake.plans.statements_sql import BALANCE_SHEET_METRICS_SQL, CASH_FLOW_METRICS_SQL

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert {tuple(r) for r in statements.balance_sheet_metrics(spark, base).collect()} == _duck(
        base, BALANCE_SHEET_METRICS_SQL)
    assert {tuple(r) for r in statements.cash_flow_metrics(spark, base).collect()} == _duck(
        base, CASH_FLOW_METRICS_SQL)
