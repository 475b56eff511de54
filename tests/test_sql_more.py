import os

import duckdb
import pytest

from ledgerlake.plans import recon, statements
from ledgerlake.plans.classify_sql import CLASSIFICATION_SUMMARY_SQL, UNCLASSIFIED_ACCOUNTS_SQL
from ledgerlake.plans.recon_sql import GL_BANK_BALANCE_SQL


def _frozen(rows):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows}


@pytest.mark.parametrize("job,sql", [
    (statements.unclassified_accounts, UNCLASSIFIED_ACCOUNTS_SQL),
    (statements.classification_summary, CLASSIFICATION_SUMMARY_SQL),
    (recon.gl_bank_balance, GL_BANK_BALANCE_SQL),
])
def test_more_match_sql(spark, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    for t in ("ledger_lines", "chart_accounts", "opening_balances"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    assert _frozen(job(spark, base).collect()) == _frozen(con.execute(sql).fetchall())
