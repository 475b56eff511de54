"""SQL statements of what some control jobs return, over the same tables
registered as views under their names (used by the tests as an independent
check of the DataFrame plans)."""

_AMOUNT = "(coalesce(debit, 0) + coalesce(credit, 0))"

WEEKEND_POSTINGS_SQL = """
SELECT row_id, entity_id, date, CASE WHEN isodow(date) = 6 THEN 'Saturday' ELSE 'Sunday' END AS weekday
FROM ledger_lines WHERE isodow(date) IN (6, 7)
"""

ROUND_AMOUNTS_SQL = f"""
SELECT row_id, entity_id, txn_no, date, CAST({_AMOUNT} AS DECIMAL(28,2)) AS amount
FROM ledger_lines WHERE {_AMOUNT} >= 10000 AND {_AMOUNT} % 1000 = 0
"""

BACKDATED_POSTINGS_SQL = """
SELECT row_id, entity_id, date, post_date, CAST(post_date - date AS INTEGER) AS lag
FROM ledger_lines WHERE date IS NOT NULL AND post_date IS NOT NULL AND post_date - date > 30
"""

MANUAL_JOURNALS_SQL = f"""
SELECT row_id, entity_id, voucher_no, CAST({_AMOUNT} AS DECIMAL(28,2)) AS amount
FROM ledger_lines WHERE lower(trim(source)) = 'manual'
"""

UNBALANCED_VOUCHERS_SQL = """
SELECT entity_id, voucher_no, CAST(sum(coalesce(debit, 0)) AS DECIMAL(28,2)) AS total_debit,
       CAST(sum(coalesce(credit, 0)) AS DECIMAL(28,2)) AS total_credit,
       CAST(sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS DECIMAL(28,2)) AS difference,
       count(*) AS lines
FROM ledger_lines GROUP BY entity_id, voucher_no
HAVING abs(sum(coalesce(debit, 0)) - sum(coalesce(credit, 0))) > 0.01
"""

RECAST_IMPACT_SQL = """
SELECT entity_id,
       CAST(sum(coalesce(debit, 0)) AS DECIMAL(28,2)) AS gross_debit,
       CAST(sum(coalesce(credit, 0)) AS DECIMAL(28,2)) AS gross_credit,
       CAST(sum(greatest(coalesce(debit, 0) - coalesce(credit, 0), 0)) AS DECIMAL(28,2)) AS net_debit,
       CAST(sum(greatest(coalesce(credit, 0) - coalesce(debit, 0), 0)) AS DECIMAL(28,2)) AS net_credit,
       count(*) FILTER (WHERE coalesce(debit, 0) > 0 AND coalesce(credit, 0) > 0) AS dual_lines,
       CAST(sum(coalesce(debit, 0)) - sum(greatest(coalesce(debit, 0) - coalesce(credit, 0), 0))
            AS DECIMAL(28,2)) AS reduction
FROM ledger_lines GROUP BY entity_id
"""

_CODE = """CASE WHEN {c} IS NULL THEN ''
     WHEN lower(trim({c})) IN ('', 'nan', 'none', '<na>') THEN ''
     WHEN regexp_matches(trim({c}), '^-*[0-9][0-9-]*\\.0$') THEN left(trim({c}), length(trim({c})) - 2)
     ELSE trim({c}) END"""

DUPLICATE_POSTINGS_SQL = f"""
WITH l AS (
  SELECT row_id, entity_id, txn_no, date, {_CODE.format(c='account_code')} AS code,
         CAST({_AMOUNT} AS DECIMAL(28,2)) AS amount, narration FROM ledger_lines),
k AS (SELECT entity_id, date, code, amount, narration, count(*) AS copies FROM l
      GROUP BY ALL HAVING count(*) > 1)
SELECT l.row_id, l.entity_id, l.txn_no, l.date, l.code, l.amount, l.narration, k.copies
FROM l JOIN k ON l.entity_id = k.entity_id AND l.date IS NOT DISTINCT FROM k.date AND l.code = k.code
  AND l.amount = k.amount AND l.narration IS NOT DISTINCT FROM k.narration
"""

DUAL_SIDED_SQL = f"""
SELECT row_id, entity_id, txn_no, {_CODE.format(c='account_code')} AS code, debit, credit
FROM ledger_lines WHERE coalesce(debit, 0) > 0 AND coalesce(credit, 0) > 0
"""

ORPHAN_CODES_SQL = f"""
WITH used AS (
  SELECT entity_id, {_CODE.format(c='account_code')} AS code, 'ledger' AS origin FROM ledger_lines
  UNION ALL
  SELECT entity_id, {_CODE.format(c='account_code')}, 'opening' FROM opening_balances),
charted AS (SELECT DISTINCT entity_id, {_CODE.format(c='account_code')} AS code FROM chart_accounts)
SELECT u.entity_id, u.code, u.origin, count(*) AS rows FROM used u
WHERE u.code <> '' AND NOT EXISTS (SELECT 1 FROM charted c WHERE c.entity_id = u.entity_id AND c.code = u.code)
GROUP BY ALL
"""

UNUSUAL_COMBINATIONS_SQL = f"""
WITH l AS (SELECT entity_id, voucher_no, {_CODE.format(c='account_code')} AS code, coalesce(debit, 0) AS dr
           FROM ledger_lines WHERE voucher_no IS NOT NULL)
SELECT entity_id, voucher_no, count(*) AS lines, CAST(sum(dr) AS DECIMAL(28,2)) AS amount
FROM l GROUP BY entity_id, voucher_no
HAVING bool_or(left(code, 1) IN ('5', '6')) AND bool_or(left(code, 1) = '3')
"""

OUTLIERS_SQL = f"""
WITH l AS (SELECT row_id, entity_id, {_CODE.format(c='account_code')} AS code,
                  CAST({_AMOUNT} AS DECIMAL(28,2)) AS amount FROM ledger_lines),
s AS (SELECT entity_id, code, count(*) AS n, avg(CAST(amount AS DOUBLE)) AS mean,
             stddev_samp(CAST(amount AS DOUBLE)) AS std FROM l WHERE code <> '' GROUP BY ALL)
SELECT l.row_id, l.entity_id, l.code, l.amount, s.mean, s.std, (CAST(l.amount AS DOUBLE) - s.mean) / s.std AS z
FROM l JOIN s USING (entity_id, code)
WHERE s.n >= 3 AND s.std > 0 AND CAST(l.amount AS DOUBLE) > s.mean + 2.5 * s.std
"""
