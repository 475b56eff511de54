"""SQL statements of planning, mapping and profiling jobs over the same
tables registered as views under their names (used by the tests as an
independent check of the DataFrame plans)."""

from ledgerlake.plans.controls_sql import _CODE

AGEING_SQL = """
WITH i AS (
  SELECT entity_id, ledger, upper(trim(party_id)) AS party,
         CAST(amount - coalesce(paid_amount, 0) AS DECIMAL(28,2)) AS o,
         DATE '2025-12-31' - coalesce(due_date, invoice_date) AS days
  FROM open_items WHERE invoice_date <= DATE '2025-12-31')
SELECT entity_id, ledger, party,
       CAST(coalesce(sum(o) FILTER (WHERE days <= 0), 0) AS DECIMAL(28,2)) AS not_due,
       CAST(coalesce(sum(o) FILTER (WHERE days BETWEEN 1 AND 30), 0) AS DECIMAL(28,2)) AS d1_30,
       CAST(coalesce(sum(o) FILTER (WHERE days BETWEEN 31 AND 60), 0) AS DECIMAL(28,2)) AS d31_60,
       CAST(coalesce(sum(o) FILTER (WHERE days BETWEEN 61 AND 90), 0) AS DECIMAL(28,2)) AS d61_90,
       CAST(coalesce(sum(o) FILTER (WHERE days > 90), 0) AS DECIMAL(28,2)) AS d90_plus,
       CAST(sum(o) AS DECIMAL(28,2)) AS total, count(*) AS items
FROM i WHERE o <> 0 GROUP BY entity_id, ledger, party
"""

_CATEGORY = """CASE lower(trim(category)) WHEN 'asset' THEN 'Asset' WHEN 'liability' THEN 'Liability'
  WHEN 'equity' THEN 'Equity' WHEN 'revenue' THEN 'Revenue' WHEN 'cogs' THEN 'COGS'
  WHEN 'expense' THEN 'Expense' WHEN 'other' THEN 'Other' END"""

MAPPING_UPSERT_SQL = f"""
WITH d AS (SELECT source_key, {_CODE.format(c='account_code')} AS code, {_CATEGORY} AS category, account_name,
                  confirmed_at, decision_id FROM mapping_decisions),
r AS (SELECT *, row_number() OVER (PARTITION BY source_key, code ORDER BY confirmed_at DESC, decision_id DESC) AS rk
      FROM d WHERE category IS NOT NULL)
SELECT source_key, code, category, account_name, confirmed_at, decision_id FROM r WHERE rk = 1
"""

KNOWN_CODES_SQL = f"""
WITH m AS ({MAPPING_UPSERT_SQL}),
ref AS (SELECT DISTINCT {_CODE.format(c='account_code')} AS code FROM reference_accounts),
codes AS (SELECT code FROM ref UNION SELECT code FROM m)
SELECT c.code, c.code IN (SELECT code FROM ref) AS in_reference,
       c.code IN (SELECT code FROM m WHERE source_key IS NOT NULL) AS in_source,
       c.code IN (SELECT code FROM m WHERE source_key IS NULL) AS in_global
FROM codes c WHERE c.code <> ''
"""

_TABLES = ["ledger_lines", "chart_accounts", "opening_balances", "bank_lines", "budget_lines", "open_items",
           "upload_files"]

DATASET_SUMMARY_SQL = (
    "WITH c AS (" + " UNION ALL ".join(
        f"SELECT entity_id, '{t}' AS table_name, count(*) AS n FROM {t} GROUP BY entity_id" for t in _TABLES)
    + "), e AS (SELECT DISTINCT entity_id FROM c), t(table_name) AS (VALUES "
    + ", ".join(f"('{t}')" for t in _TABLES)
    + ") SELECT e.entity_id, t.table_name, coalesce(c.n, 0) AS rows FROM e CROSS JOIN t "
    "LEFT JOIN c ON c.entity_id = e.entity_id AND c.table_name = t.table_name"
)

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'source' AS column_name, source AS value FROM ledger_lines
  UNION ALL SELECT 'account_code', account_code FROM ledger_lines
  UNION ALL SELECT 'voucher_prefix', split_part(voucher_no, '-', 1) FROM ledger_lines)
SELECT column_name, value, count(*) AS rows, count(*) * 100.0 / (SELECT count(*) FROM ledger_lines) AS pct
FROM v GROUP BY column_name, value
"""
