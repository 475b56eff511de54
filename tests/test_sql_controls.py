import os

import duckdb
import pytest

from ledgerlake.plans import controls, statements
from ledgerlake.plans import controls_sql as q
from ledgerlake.plans.statements_sql import TB_TOTALS_SQL

CASES = [
    (controls.ctl_weekend, q.WEEKEND_POSTINGS_SQL),
    (controls.ctl_round_numbers, q.ROUND_AMOUNTS_SQL),
    (controls.ctl_backdated, q.BACKDATED_POSTINGS_SQL),
    (controls.ctl_manual_journals, q.MANUAL_JOURNALS_SQL),
    (controls.unbalanced_journals, q.UNBALANCED_VOUCHERS_SQL),
    (controls.recast_impact, q.RECAST_IMPACT_SQL),
    (controls.ctl_duplicates, q.DUPLICATE_POSTINGS_SQL),
    (controls.dual_sided, q.DUAL_SIDED_SQL),
    (statements.orphan_codes, q.ORPHAN_CODES_SQL),
    (controls.ctl_unusual_combo, q.UNUSUAL_COMBINATIONS_SQL),
    (controls.ctl_outliers, q.OUTLIERS_SQL),
    (statements.tb_totals, TB_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_controls_match_sql(spark, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    for t in ("ledger_lines", "opening_balances", "chart_accounts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    def rounded(rows):
        return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}

    want = rounded(con.execute(sql).fetchall())
    got = rounded(job(spark, base).collect())
    assert got == want
