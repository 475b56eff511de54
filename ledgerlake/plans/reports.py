"""Reporting jobs on accounts, cash and peers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, code_key, nz
from ledgerlake.operators import account_reports as ar
from ledgerlake.operators import statements as st
from ledgerlake.operators.classify import classify_accounts
from ledgerlake.operators.peers import peer_positions
from ledgerlake.operators.period_close import account_names
from ledgerlake.operators.planning import cash_outlook as _cash_outlook
from ledgerlake.operators.recon import bank_accounts
from ledgerlake.plans.common import Job, write_ordered, write_version
from ledgerlake.plans.statements import StatementInputs


def general_ledger_report(spark: SparkSession, base: str) -> DataFrame:
    """Every account's ledger, written per entity with accounts and lines in order."""
    job = Job(spark, base)
    t = job.t
    report = ar.general_ledger(t.ledger_lines, t.opening_balances, account_names(t.ledger_lines, t.opening_balances))
    return write_ordered(report, job.out("general_ledger_report"), "entity_id", ["code", "line_no"])


def lead_schedules(spark: SparkSession, base: str) -> DataFrame:
    """The accounts behind every statement line, with the year before beside them."""
    inp = StatementInputs(spark, base)
    t = inp.job.t
    tb = write_version(inp.tb, inp.job.out("lead_schedules/trial_balance"))
    rows = ar.lead_schedules(tb, inp.classified, account_names(t.ledger_lines, t.opening_balances))
    return write_version(rows, inp.job.out("lead_schedules/rows"), ["entity_id", "fiscal_year"])


def post_close_changes(spark: SparkSession, base: str, close_days: int = 30) -> DataFrame:
    """What lines that arrived after a month was reported changed in it."""
    return ar.post_close_changes(Job(spark, base).t.ledger_lines, close_days)


def cash_outlook(spark: SparkSession, base: str, as_of: str = "2025-12-31", weeks: int = 13) -> DataFrame:
    """Every entity's bank balance in the coming weeks if open invoices are paid when due."""
    t = Job(spark, base).t
    banks = bank_accounts(classify_accounts(t.chart_accounts), t.chart_accounts).select("entity_id", "code")
    net = lambda rows, debit, credit: rows.select("entity_id", code_key("account_code").alias("code"), (nz(debit) - nz(credit)).alias("net"))
    posted = net(t.ledger_lines.where(F.col("date") <= F.to_date(F.lit(as_of))), "debit", "credit")
    moves = posted.union(net(t.opening_balances, "opening_debit", "opening_credit")).groupBy("entity_id", "code").agg(F.sum("net").alias("net"))
    start = moves.join(banks, ["entity_id", "code"], "left_semi").groupBy("entity_id").agg(F.sum("net").cast(TOTAL).alias("start"))
    return _cash_outlook(t.open_items, start, as_of, weeks)


def peer_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """Every entity's ratios among those of all entities of the same year."""
    inp = StatementInputs(spark, base)
    return peer_positions(st.ratios(inp.fig), f"{inp.job.out('peer_order')}/{uuid.uuid4().hex}")
