import os

import duckdb
import pytest

from ledgerlake.plans import mapping, planning, profiling
from ledgerlake.plans import misc_sql as q

TABLES = ["ledger_lines", "chart_accounts", "opening_balances", "bank_lines", "budget_lines", "open_items",
          "upload_files", "mapping_decisions", "reference_accounts"]


@pytest.mark.parametrize("job,sql", [
    (planning.ageing, q.AGEING_SQL),
    (mapping.known_codes, q.KNOWN_CODES_SQL),
    (profiling.dataset_summary, q.DATASET_SUMMARY_SQL),
    (profiling.value_counts, q.VALUE_COUNTS_SQL),
    (mapping.mapping_upsert, q.MAPPING_UPSERT_SQL),
])
def test_misc_match_sql(spark, job, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")

    def rounded(rows):
        return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}

    assert rounded(job(spark, base).collect()) == rounded(con.execute(sql).fetchall())
