"""SQL statement of the account classification over the chart table: the
default rule list as a VALUES table, first matching rule by number."""

from ledgerlake.functions.rules import CLASSIFICATION_RULES


def _q(v):
    return "NULL" if v is None else "'" + str(v).replace("'", "''") + "'"


def _rule_rows() -> str:
    rows = []
    for i, (kind, value, fs, cat, sub, label, order, contra) in enumerate(CLASSIFICATION_RULES, start=1):
        lo, hi = value if kind == "code_range" else (None, None)
        typ = value if kind == "account_type" else None
        rows.append(f"({i}, {_q(kind)}, {lo if lo is not None else 'NULL'}, {hi if hi is not None else 'NULL'}, "
                    f"{_q(typ)}, {_q(fs)}, {_q(cat)}, {_q(sub)}, {_q(label)}, {order}, {str(contra).lower()})")
    return ",\n  ".join(rows)


CLASSIFY_ACCOUNTS_SQL = f"""
WITH rules(rule_no, kind, lo, hi, typ, fs, cat, sub, label, sort_order, is_contra) AS (VALUES
  {_rule_rows()}),
chart AS (
  SELECT entity_id,
         CASE WHEN account_code IS NULL OR lower(trim(account_code)) IN ('', 'nan', 'none', '<na>') THEN ''
              WHEN regexp_matches(trim(account_code), '^-*[0-9][0-9-]*\\.0$')
                THEN left(trim(account_code), length(trim(account_code)) - 2)
              ELSE trim(account_code) END AS code,
         lower(trim(account_type)) = 'contra-asset' AS contra
  FROM chart_accounts),
accounts AS (
  SELECT entity_id, code, coalesce(bool_or(contra), false) AS contra,
         CASE WHEN regexp_matches(code, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(code AS DOUBLE) END AS num
  FROM chart WHERE code <> '' GROUP BY entity_id, code),
matched AS (
  SELECT a.entity_id, a.code, min(r.rule_no) AS rule_no
  FROM accounts a JOIN rules r
    ON (r.kind = 'code_range' AND a.num BETWEEN r.lo AND r.hi)
    OR (r.kind = 'account_type' AND a.contra AND lower(r.typ) = 'contra-asset')
  GROUP BY a.entity_id, a.code)
SELECT a.entity_id, a.code, r.fs AS financial_statement,
       CASE WHEN r.fs = 'BS' THEN r.cat END AS bs_category, CASE WHEN r.fs = 'BS' THEN r.sub END AS bs_sub_category,
       CASE WHEN r.fs = 'IS' THEN r.cat END AS pl_category, CASE WHEN r.fs = 'IS' THEN r.sub END AS pl_sub_category,
       r.label AS grouping_label, coalesce(r.sort_order, 9999) AS sort_order, coalesce(r.is_contra, false) AS is_contra,
       m.rule_no
FROM accounts a LEFT JOIN matched m USING (entity_id, code) LEFT JOIN rules r ON r.rule_no = m.rule_no
"""

UNCLASSIFIED_ACCOUNTS_SQL = f"""
WITH cls AS ({CLASSIFY_ACCOUNTS_SQL})
SELECT entity_id, code,
       regexp_matches(code, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         AND TRY_CAST(code AS DOUBLE) IS NOT NULL AS is_numeric
FROM cls WHERE rule_no IS NULL
"""

CLASSIFICATION_SUMMARY_SQL = f"""
WITH cls AS ({CLASSIFY_ACCOUNTS_SQL})
SELECT entity_id, financial_statement, grouping_label, count(*) AS accounts, list_sort(list(code)) AS codes,
       min(sort_order) AS min_sort_order
FROM cls GROUP BY entity_id, financial_statement, grouping_label
"""
