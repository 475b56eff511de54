import os

import duckdb
import pytest

from ledgerlake.plans import recon
from ledgerlake.plans import recon_sql as q


@pytest.mark.parametrize("job,sql", [
    (recon.bank_accounts, q.BANK_ACCOUNTS_SQL),
    (recon.book_entries, q.BOOK_ENTRIES_SQL),
    (recon.statement_entries, q.STATEMENT_ENTRIES_SQL),
])
def test_recon_inputs_match_sql(spark, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    for t in ("ledger_lines", "chart_accounts", "bank_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    assert {tuple(r) for r in job(spark, base).collect()} == {tuple(r) for r in con.execute(sql).fetchall()}
