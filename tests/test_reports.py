"""Reports on accounts, cash and peers, compared with plain computations."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.columns import code_key
from ledgerlake.operators.peers import peer_positions
from ledgerlake.operators.planning import cash_outlook
from ledgerlake.plans import planning, reports, statements
from ledgerlake.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    """Ledger lines with a date and a normalised code."""
    rows = read_table(spark, data_dir, "ledger_lines").withColumn("code", code_key("account_code")).where("date is not null and code <> ''").collect()
    return rows


def net(r):
    return (r.debit or 0) - (r.credit or 0)


def test_account_ledgers_equal_adding_up_line_by_line(spark, data_dir, lines):
    balance = defaultdict(Decimal)
    for r in read_table(spark, data_dir, "opening_balances").withColumn("code", code_key("account_code")).where("code <> ''").collect():
        balance[r.entity_id, r.code] += (r.opening_debit or 0) - (r.opening_credit or 0)
    for r in lines:
        balance[r.entity_id, r.code] += 0
    want = {(*k, 0): (None, v) for k, v in balance.items()}
    count = defaultdict(int)
    for r in sorted(lines, key=lambda r: (r.date, r.row_id)):
        key = r.entity_id, r.code
        count[key] += 1
        balance[key] += net(r)
        want[(*key, count[key])] = r.row_id, balance[key]
    report = reports.general_ledger_report(spark, data_dir)
    assert {(r.entity_id, r.code, r.line_no): (r.row_id, r.balance) for r in report.collect()} == want
    ends = report.groupBy("entity_id", "code").agg(F.max_by("balance", "line_no").alias("balance")).where("entity_id > 0")
    closing = statements.running_balance(spark, data_dir).groupBy("entity_id", "code").agg(F.max_by("closing", "month").alias("closing"))
    assert ends.join(closing, ["entity_id", "code"]).where("balance <> closing").count() == 0


def test_lead_schedules_add_up_to_the_statements(spark, data_dir):
    rows = reports.lead_schedules(spark, data_dir).cache()
    tb = statements.tb_from_gl(spark, data_dir)
    years = tb.groupBy("entity_id", "fiscal_year").agg(F.sum(F.col("closing_debit") - F.col("closing_credit")).alias("want"))
    assert rows.groupBy("entity_id", "fiscal_year").agg(F.sum("closing").alias("got")).join(years, ["entity_id", "fiscal_year"]).where("got <> want").count() == 0
    labels = rows.where("financial_statement = 'IS'").groupBy("entity_id", "fiscal_year", F.col("grouping_label").alias("line_item")).agg(F.sum("closing").alias("closing"))
    printed = statements.profit_loss_lines(spark, data_dir).where("level = 1")
    both = labels.join(printed, ["entity_id", "fiscal_year", "line_item"], "full").where("abs(coalesce(closing, 0)) <> abs(coalesce(amount, 0))")
    assert both.count() == 0
    own = {(r.entity_id, r.fiscal_year, r.code): r.closing_debit - r.closing_credit for r in tb.collect()}
    for r in rows.collect():
        before = own.get((r.entity_id, r.fiscal_year - 1, r.code), Decimal(0)) if r.fiscal_year > 2024 else None
        assert (r.closing, r.prior_closing) == (own.get((r.entity_id, r.fiscal_year, r.code), 0), before)
        assert r.change == (None if before is None else r.closing - before)
    assert {k for k in own if k[1] == 2024} == {(r.entity_id, 2024, r.code) for r in rows.where("fiscal_year = 2024").collect()}


def test_late_lines_are_told_from_reported_ones(spark, data_dir, lines):
    want, seen = defaultdict(lambda: [Decimal(0), Decimal(0), 0, 0]), set()
    for r in sorted(lines, key=lambda r: (r.loaded_at, r.row_id)):
        month = r.date.replace(day=1)
        reported = (month + dt.timedelta(days=32)).replace(day=1) + dt.timedelta(days=29)
        late = r.loaded_at.date() > reported
        row = want[r.entity_id, month, r.code]
        row[late] += net(r)
        same = (r.entity_id, r.txn_no, r.voucher_no, r.date, r.account_code, r.debit, r.credit, r.narration)
        if late:
            row[2] += 1
            row[3] += same in seen
        seen.add(same)
    got = {(r.entity_id, r.month, r.code): [r.reported, r.late, r.late_lines, r.resent_lines] for r in reports.post_close_changes(spark, data_dir).collect()}
    assert got == {k: v for k, v in want.items() if v[2]} and got


def test_cash_runs_out_in_the_week_it_is_due(spark):
    day = lambda n: dt.date(2025, 12, 31) + dt.timedelta(days=n)
    items = [(1, "AR", 50, None, -9), (1, "AP", 130, 30, 0), (1, "AP", 20, None, 8), (1, "AR", 40, None, 14), (1, "AR", 7, None, 15), (2, "AP", 5, None, None), (3, "AR", 5, 5, 3)]
    items = spark.createDataFrame([(e, side, "P", Decimal(a), p and Decimal(p), day(-20), None if d is None else day(d)) for e, side, a, p, d in items],
                                  "entity_id long, ledger string, party_id string, amount decimal(18,2), paid_amount decimal(18,2), invoice_date date, due_date date")
    start = spark.createDataFrame([(1, Decimal(60)), (9, Decimal(1))], "entity_id long, start decimal(28,2)")
    got = {(r.entity_id, r.week): (r.week_end, int(r.receipts), int(r.payments), int(r.balance), r.shortfall) for r in cash_outlook(items, start, "2025-12-31", 2).collect()}
    assert got == {
        (1, 1): (day(7), 50, 100, 10, False), (1, 2): (day(14), 40, 20, 30, False), (1, 3): (None, 7, 0, 37, False),
        (2, 1): (day(7), 0, 5, -5, True), (2, 2): (day(14), 0, 0, -5, True), (2, 3): (None, 0, 0, -5, True)}


def test_outlook_covers_all_aged_invoices(spark, data_dir):
    totals = {(r.entity_id, r.ledger): r.total for r in planning.ageing(spark, data_dir).groupBy("entity_id", "ledger").agg(F.sum("total").alias("total")).collect()}
    rows = reports.cash_outlook(spark, data_dir).groupBy("entity_id").agg(F.sum("receipts").alias("AR"), F.sum("payments").alias("AP"), F.count("*").alias("n")).collect()
    assert {r.n for r in rows} == {14}
    assert {(r.entity_id, side): r[side] for r in rows for side in ("AR", "AP") if r[side] or (r.entity_id, side) in totals} == totals


def test_positions_among_peers(spark, tmp_path):
    values = [(i, 2024 + i % 2, [0.0, 1.5, 1.5, 2.0, -3.0, 1.5000000001][i % 6], float(i == 4)) for i in range(40)]
    got = peer_positions(spark.createDataFrame(values, "entity_id long, fiscal_year int, a double, b double"), f"{tmp_path}/order").collect()
    for r in got:
        peers = [round(v[2 if r.ratio == "a" else 3], 6) for v in values if v[1] == r.fiscal_year and v[2 if r.ratio == "a" else 3]]
        own, ranked = round(r.value, 6), sorted(peers)
        assert r.peers == len(peers)
        assert r.median == pytest.approx((ranked[(len(peers) - 1) // 2] + ranked[len(peers) // 2]) / 2)
        place = sum(p < own for p in peers) + (peers.count(own) - 1) / 2
        assert r.position == (pytest.approx(place / (len(peers) - 1)) if len(peers) > 1 else None)
    assert {(r.entity_id, r.ratio) for r in got} == {(v[0], c) for v in values for c, x in (("a", v[2]), ("b", v[3])) if x}
