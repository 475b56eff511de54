import os

import duckdb
import pytest

from ledgerlake.plans import statements
from ledgerlake.plans.classify_sql import CLASSIFY_ACCOUNTS_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classification_matches_sql(spark, folder):
    base = os.path.normpath(os.path.join(os.environ["TEST_DATA_DIR"], folder))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW chart_accounts AS SELECT * FROM read_parquet('{base}/chart_accounts.parquet')")
    want = {tuple(r) for r in con.execute(CLASSIFY_ACCOUNTS_SQL).fetchall()}
    got = {tuple(r) for r in statements.classify_accounts(spark, base).collect()}
    assert got == want
