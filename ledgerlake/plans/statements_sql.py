"""SQL statements of what some statement jobs return, over the same tables
registered as views under their names (used by the tests as an independent
check of the DataFrame plans)."""

_CODE = """CASE WHEN {c} IS NULL THEN ''
     WHEN lower(trim({c})) IN ('', 'nan', 'none', '<na>') THEN ''
     WHEN regexp_matches(trim({c}), '^-*[0-9][0-9-]*\\.0$') THEN left(trim({c}), length(trim({c})) - 2)
     ELSE trim({c}) END"""

_INCOME = ("(regexp_matches({c}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
           "AND TRY_CAST({c} AS DOUBLE) BETWEEN 4000 AND 6999)")

LEDGER_SUMMARY_SQL = f"""
SELECT entity_id, {_CODE.format(c='account_code')} AS code,
       CAST(sum(coalesce(debit, 0)) AS DECIMAL(28,2)) AS total_debit,
       CAST(sum(coalesce(credit, 0)) AS DECIMAL(28,2)) AS total_credit,
       count(*) AS lines,
       CAST(sum(coalesce(debit, 0)) - sum(coalesce(credit, 0)) AS DECIMAL(28,2)) AS net
FROM ledger_lines GROUP BY 1, 2
"""

TRIAL_BALANCE_SQL = f"""
WITH years AS (SELECT 2024 AS fy UNION ALL SELECT 2025),
lines AS (
  SELECT entity_id, {_CODE.format(c='account_code')} AS code, date,
         coalesce(debit, 0) AS dr, coalesce(credit, 0) AS cr
  FROM ledger_lines WHERE date IS NOT NULL),
lines2 AS (SELECT * FROM lines WHERE code <> ''),
contrib AS (
  SELECT l.entity_id, y.fy,
         CASE WHEN year(l.date) < y.fy AND {_INCOME.format(c='l.code')} THEN '3100' ELSE l.code END AS code,
         CASE WHEN year(l.date) < y.fy THEN l.dr - l.cr END AS open_net,
         CASE WHEN year(l.date) = y.fy THEN l.dr END AS pdr,
         CASE WHEN year(l.date) = y.fy THEN l.cr END AS pcr,
         CASE WHEN year(l.date) = y.fy THEN 1 ELSE 0 END AS pl,
         CASE WHEN year(l.date) < y.fy THEN 1 ELSE 0 END AS er
  FROM lines2 l JOIN years y ON year(l.date) <= y.fy
  UNION ALL
  SELECT o.entity_id, y.fy,
         CASE WHEN {_INCOME.format(c=_CODE.format(c='o.account_code'))} THEN '3100'
              ELSE {_CODE.format(c='o.account_code')} END,
         coalesce(o.opening_debit, 0) - coalesce(o.opening_credit, 0), NULL, NULL, 0, 1
  FROM opening_balances o, years y WHERE {_CODE.format(c='o.account_code')} <> ''),
agg AS (
  SELECT entity_id, fy, code, coalesce(sum(open_net), 0) AS onet, coalesce(sum(pdr), 0) AS pdr,
         coalesce(sum(pcr), 0) AS pcr, sum(pl) AS pl, sum(er) AS er
  FROM contrib GROUP BY 1, 2, 3)
SELECT entity_id, CAST(fy AS INTEGER) AS fiscal_year, code,
       CAST(greatest(onet, 0) AS DECIMAL(28,2)) AS opening_debit,
       CAST(greatest(-onet, 0) AS DECIMAL(28,2)) AS opening_credit,
       CAST(pdr AS DECIMAL(28,2)) AS period_debit, CAST(pcr AS DECIMAL(28,2)) AS period_credit,
       CAST(greatest(onet + pdr - pcr, 0) AS DECIMAL(28,2)) AS closing_debit,
       CAST(greatest(-(onet + pdr - pcr), 0) AS DECIMAL(28,2)) AS closing_credit
FROM agg
WHERE pl > 0 OR onet <> 0 OR (NOT {_INCOME.format(c='code')} AND er > 0)
"""


def profit_loss_metrics_sql() -> str:
    """P&L metrics from the trial-balance and classification statements."""
    from ledgerlake.plans.classify_sql import CLASSIFY_ACCOUNTS_SQL

    def pct(x):
        return f"CASE WHEN revenue = 0 THEN 0.0 ELSE CAST({x} AS DOUBLE) / CAST(revenue AS DOUBLE) * 100.0 END"

    return f"""
WITH tb AS ({TRIAL_BALANCE_SQL}), cls AS ({CLASSIFY_ACCOUNTS_SQL}),
ctb AS (SELECT tb.entity_id, tb.fiscal_year, cls.pl_category, cls.pl_sub_category,
               tb.closing_debit - tb.closing_credit AS cb
        FROM tb LEFT JOIN cls ON tb.entity_id = cls.entity_id AND tb.code = cls.code),
f AS (SELECT entity_id, fiscal_year,
        -coalesce(sum(cb) FILTER (WHERE pl_category = 'Revenue'), 0) AS revenue,
        coalesce(sum(cb) FILTER (WHERE pl_category = 'Cost of Sales'), 0) AS cogs,
        coalesce(sum(cb) FILTER (WHERE pl_category = 'Operating Expenses'), 0) AS opex,
        coalesce(sum(cb) FILTER (WHERE pl_category = 'Operating Expenses'
                                 AND pl_sub_category = 'Depreciation & Amortisation'), 0) AS dep,
        coalesce(sum(cb) FILTER (WHERE pl_category = 'Finance Costs'), 0) AS fin
      FROM ctb GROUP BY entity_id, fiscal_year),
g AS (SELECT *, revenue - cogs AS gp, revenue - cogs - (opex - dep) AS ebitda, revenue - cogs - opex AS ebit,
             revenue - cogs - opex - fin AS pbt FROM f)
SELECT entity_id, fiscal_year, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(cogs AS DECIMAL(28,2)) AS cogs,
       CAST(gp AS DECIMAL(28,2)) AS gross_profit, CAST(opex AS DECIMAL(28,2)) AS opex,
       CAST(dep AS DECIMAL(28,2)) AS depreciation, CAST(ebitda AS DECIMAL(28,2)) AS ebitda,
       CAST(ebit AS DECIMAL(28,2)) AS ebit, CAST(fin AS DECIMAL(28,2)) AS finance_costs,
       CAST(pbt AS DECIMAL(28,2)) AS pbt, CAST(0 AS DECIMAL(28,2)) AS tax, CAST(pbt AS DECIMAL(28,2)) AS net_profit,
       {pct('gp')} AS gross_margin, {pct('ebitda')} AS ebitda_margin, {pct('ebit')} AS ebit_margin,
       {pct('pbt')} AS net_margin
FROM g
"""


PROFIT_LOSS_METRICS_SQL = profit_loss_metrics_sql()


def _classified_tb_cte() -> str:
    from ledgerlake.plans.classify_sql import CLASSIFY_ACCOUNTS_SQL

    return f"""tb AS ({TRIAL_BALANCE_SQL}), cls AS ({CLASSIFY_ACCOUNTS_SQL}),
ctb AS (SELECT tb.entity_id, tb.fiscal_year, cls.*  EXCLUDE (entity_id, code),
               tb.closing_debit - tb.closing_credit AS cb, tb.opening_debit - tb.opening_credit AS ob,
               (tb.closing_debit - tb.closing_credit) - (tb.opening_debit - tb.opening_credit) AS mv
        FROM tb LEFT JOIN cls ON tb.entity_id = cls.entity_id AND tb.code = cls.code)"""


def _s(value: str, cond: str) -> str:
    return f"coalesce(sum({value}) FILTER (WHERE {cond}), 0)"


def _net_profit() -> str:
    parts = [_s("cb", f"pl_category = '{c}'") for c in ("Revenue", "Cost of Sales", "Operating Expenses", "Finance Costs")]
    return f"(-{parts[0]} - {parts[1]} - {parts[2]} - {parts[3]})"


def balance_sheet_metrics_sql() -> str:
    net = _net_profit()
    return f"""
WITH {_classified_tb_cte()},
f AS (SELECT entity_id, fiscal_year,
        {_s('cb', "bs_category = 'Assets' AND bs_sub_category = 'Current Assets'")} AS ca,
        {_s('cb', "bs_category = 'Assets' AND bs_sub_category = 'Non-Current Assets'")} AS nca,
        -{_s('cb', "bs_category = 'Liabilities' AND bs_sub_category = 'Current Liabilities'")} AS cl,
        -{_s('cb', "bs_category = 'Liabilities' AND bs_sub_category = 'Non-Current Liabilities'")} AS ncl,
        -{_s('cb', "bs_category = 'Equity'")} + {net} AS te
      FROM ctb GROUP BY entity_id, fiscal_year)
SELECT entity_id, fiscal_year, CAST(ca AS DECIMAL(28,2)) AS current_assets,
       CAST(nca AS DECIMAL(28,2)) AS non_current_assets, CAST(ca + nca AS DECIMAL(28,2)) AS total_assets,
       CAST(cl AS DECIMAL(28,2)) AS current_liabilities, CAST(ncl AS DECIMAL(28,2)) AS non_current_liabilities,
       CAST(cl + ncl AS DECIMAL(28,2)) AS total_liabilities, CAST(te AS DECIMAL(28,2)) AS total_equity,
       CAST(ca + nca - (cl + ncl + te) AS DECIMAL(28,2)) AS difference, abs(ca + nca - (cl + ncl + te)) <= 0.01 AS balanced
FROM f
"""


def cash_flow_metrics_sql() -> str:
    net = _net_profit()
    cash = "grouping_label = 'Cash & Cash Equivalents'"
    return f"""
WITH {_classified_tb_cte()},
f AS (SELECT entity_id, fiscal_year,
        {net} + {_s('mv', "grouping_label = 'Depreciation & Amortisation'")}
          - {_s('mv', "bs_sub_category = 'Current Assets' AND coalesce(grouping_label, '') <> 'Cash & Cash Equivalents'")}
          - {_s('mv', "bs_sub_category = 'Current Liabilities'")} AS cfo,
        -{_s('mv', "contains(grouping_label, 'Property, Plant & Equipment') AND NOT is_contra")} AS cfi,
        -{_s('mv', "bs_sub_category = 'Non-Current Liabilities'")}
          - {_s('mv', "bs_category = 'Equity' AND coalesce(bs_sub_category, '') <> 'Retained Earnings'")} AS cff,
        {_s('ob', cash)} AS oc, {_s('cb', cash)} AS cc
      FROM ctb GROUP BY entity_id, fiscal_year)
SELECT entity_id, fiscal_year, CAST(cfo AS DECIMAL(28,2)) AS cfo, CAST(cfi AS DECIMAL(28,2)) AS cfi,
       CAST(cff AS DECIMAL(28,2)) AS cff, CAST(cfo + cfi + cff AS DECIMAL(28,2)) AS net_change,
       CAST(oc AS DECIMAL(28,2)) AS opening_cash, CAST(cc AS DECIMAL(28,2)) AS closing_cash,
       CAST(cfo + cfi + cff - (cc - oc) AS DECIMAL(28,2)) AS difference, abs(cfo + cfi + cff - (cc - oc)) <= 0.01 AS reconciled
FROM f
"""


BALANCE_SHEET_METRICS_SQL = balance_sheet_metrics_sql()
CASH_FLOW_METRICS_SQL = cash_flow_metrics_sql()


TB_TOTALS_SQL = f"""
WITH tb AS ({TRIAL_BALANCE_SQL}),
t AS (SELECT entity_id, fiscal_year, sum(opening_debit) AS od, sum(opening_credit) AS oc, sum(period_debit) AS pd,
             sum(period_credit) AS pc, sum(closing_debit) AS cd, sum(closing_credit) AS cc
      FROM tb GROUP BY entity_id, fiscal_year),
s AS (SELECT entity_id, fiscal_year, 'opening' AS stage, od AS debit, oc AS credit FROM t
      UNION ALL SELECT entity_id, fiscal_year, 'period', pd, pc FROM t
      UNION ALL SELECT entity_id, fiscal_year, 'closing', cd, cc FROM t)
SELECT entity_id, fiscal_year, stage, CAST(debit AS DECIMAL(28,2)) AS debit, CAST(credit AS DECIMAL(28,2)) AS credit,
       CAST(debit - credit AS DECIMAL(28,2)) AS difference, abs(debit - credit) <= 0.01 AS balanced
FROM s
"""
