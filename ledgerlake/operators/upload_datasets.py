"""Trial balances and account placements of single uploaded files.

Each file is a dataset of its own: its lines meet no other file, ledger or
opening balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, code_key, parse_amount

AMOUNTS = ["opening_debit", "opening_credit", "period_debit", "period_credit", "closing_debit", "closing_credit"]


def _amount(field: str) -> Column:
    return F.coalesce(parse_amount(field), F.lit(0))


def _summed(rows: DataFrame, amounts: dict[str, Column]) -> DataFrame:
    rows = rows.select("file_id", "entity_id", "detected_type", code_key("account_code").alias("code"), *(amounts[a].alias(a) for a in AMOUNTS))
    opened = (F.col("opening_debit") != 0) | (F.col("opening_credit") != 0)
    return rows.where("code <> ''").groupBy("file_id", "entity_id", "detected_type", "code").agg(
        *(F.sum(a).cast(TOTAL).alias(a) for a in AMOUNTS), F.bool_or(opened).alias("opened"))


def file_trial_balances(landed: DataFrame) -> DataFrame:
    """One line per file and account; ``opened`` tells whether a row had an opening amount.

    Ledger rows all count as the period's, whatever their date, and accounts open
    at zero.  Trial balances keep their own columns.
    """
    debit, credit, zero = _amount("debit"), _amount("credit"), F.lit(0)
    net = debit - credit
    ledger = {"opening_debit": zero, "opening_credit": zero, "period_debit": debit, "period_credit": credit, "closing_debit": net, "closing_credit": zero}
    posted = _summed(landed.where("detected_type = 'general_ledger'"), ledger)
    closing = F.col("closing_debit")
    posted = posted.withColumns({"closing_debit": F.greatest(closing, zero).cast(TOTAL), "closing_credit": F.greatest(-closing, zero).cast(TOTAL)})
    return posted.unionByName(_summed(landed.where("detected_type = 'trial_balance'"), {a: _amount(a) for a in AMOUNTS}))


def placements(classified: DataFrame, extended: DataFrame) -> DataFrame:
    """``classified`` accounts, those that no rule places with the statement that ``extended`` assumes for them.

    Assumed placements have rule number 0; accounts without any are left out.
    """
    balance = F.col("financial_statement") == "BS"
    part = lambda on, column: F.when(on, F.col(column))
    assumed = extended.select(
        "entity_id", "code", "financial_statement", part(balance, "category").alias("bs_category"), part(balance, "sub_category").alias("bs_sub_category"),
        part(~balance, "category").alias("pl_category"), part(~balance, "sub_category").alias("pl_sub_category"), "grouping_label", "sort_order",
        F.lit(False).alias("is_contra"), F.lit(0).alias("rule_no"))
    return classified.where("rule_no is not null").unionByName(assumed)


def limitations(figures: DataFrame) -> DataFrame:
    """``file_id, limitation``: what a reader of a file's statements should know."""
    notes = {
        "no opening balances: accounts open at zero": ~F.col("has_opening"),
        "no ledger lines: balances as delivered": F.col("detected_type") == "trial_balance",
        "some accounts are placed by users' categories": F.col("assumed") > 0,
        "some accounts have no placement and are left out": F.col("unplaced") > 0,
    }
    found = F.array_compact(F.array(*(F.when(test, F.lit(note)) for note, test in notes.items())))
    return figures.select("file_id", F.explode(found).alias("limitation"))
