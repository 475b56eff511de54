"""SQL statements of the reconciliation inputs over the same tables
registered as views under their names (used by the tests as an independent
check of the DataFrame plans)."""

from ledgerlake.plans.classify_sql import CLASSIFY_ACCOUNTS_SQL
from ledgerlake.plans.controls_sql import _CODE

BANK_ACCOUNTS_SQL = f"""
WITH cls AS ({CLASSIFY_ACCOUNTS_SQL}),
cash AS (SELECT entity_id, code FROM cls WHERE grouping_label = 'Cash & Cash Equivalents'),
named AS (SELECT entity_id, {_CODE.format(c='account_code')} AS code,
                 bool_or(coalesce(contains(lower(account_name), 'bank'), false)) AS nb
          FROM chart_accounts GROUP BY ALL),
c AS (SELECT cash.entity_id, cash.code, coalesce(named.nb, false) AS named_bank
      FROM cash LEFT JOIN named ON cash.entity_id = named.entity_id AND cash.code = named.code),
a AS (SELECT entity_id, bool_or(named_bank) AS any_named FROM c GROUP BY entity_id)
SELECT c.entity_id, c.code, c.named_bank FROM c JOIN a USING (entity_id) WHERE c.named_bank OR NOT a.any_named
"""

BOOK_ENTRIES_SQL = f"""
WITH banks AS ({BANK_ACCOUNTS_SQL})
SELECT l.row_id, l.entity_id, l.date, l.voucher_no, l.narration,
       CAST(coalesce(l.debit, 0) - coalesce(l.credit, 0) AS DECIMAL(28,2)) AS amount
FROM ledger_lines l JOIN banks b ON l.entity_id = b.entity_id AND {_CODE.format(c='l.account_code')} = b.code
"""

STATEMENT_ENTRIES_SQL = """
SELECT line_id, entity_id, bank_account, date, reference, narration,
       CAST(coalesce(bank_credit, 0) - coalesce(bank_debit, 0) AS DECIMAL(28,2)) AS amount
FROM bank_lines
"""


def _gl_bank_balance_sql() -> str:
    from ledgerlake.plans.statements_sql import TRIAL_BALANCE_SQL

    return f"""
WITH tb AS ({TRIAL_BALANCE_SQL}), banks AS ({BANK_ACCOUNTS_SQL})
SELECT tb.entity_id, tb.fiscal_year, CAST(sum(tb.closing_debit - tb.closing_credit) AS DECIMAL(28,2)) AS balance,
       count(*) AS accounts
FROM tb JOIN banks ON tb.entity_id = banks.entity_id AND tb.code = banks.code
GROUP BY tb.entity_id, tb.fiscal_year
"""


GL_BANK_BALANCE_SQL = _gl_bank_balance_sql()
