import datetime as dt
from collections import defaultdict
from decimal import Decimal

from ledgerlake.operators.trial_balance import ledger_summary
from ledgerlake.plans import recon
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming.ledger_streams import bank_candidates, deduplicated_lines, running_trial_balance


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_stream_tb_equals_batch_and_survives_rerun(spark, data_dir):
    batch = ledger_summary(read_table(spark, data_dir, "ledger_lines"))
    first = running_trial_balance(spark, data_dir)
    assert _as_set(first.select(*batch.columns)) == _as_set(batch)
    again = running_trial_balance(spark, data_dir)  # restart from checkpoint: nothing new, same state
    assert _as_set(again.select(*batch.columns)) == _as_set(batch)


def test_stream_dedup_keeps_first_arrivals(spark, data_dir):
    lines = read_table(spark, data_dir, "ledger_lines").collect()
    keys = ["entity_id", "txn_no", "voucher_no", "date", "account_code", "debit", "credit", "narration"]
    first = {}
    for r in sorted(lines, key=lambda r: (r.loaded_at, r.row_id)):
        first.setdefault(tuple(r[k] for k in keys), r.row_id)
    got = {r.row_id for r in deduplicated_lines(spark, data_dir).collect()}
    assert got == set(first.values())


def test_bank_candidates_are_complete_but_for_late_entries(spark, data_dir):
    arrived = {name: {r[0]: r[1].date() for r in read_table(spark, data_dir, name).select(key, "loaded_at").collect()} for name, key in (("ledger_lines", "row_id"), ("bank_lines", "line_id"))}
    lines = defaultdict(list)
    for s in recon.statement_entries(spark, data_dir).where("date is not null and amount <> 0").collect():
        lines[s.entity_id, s.amount].append(s)
    want, late = set(), set()
    for b in recon.book_entries(spark, data_dir).where("date is not null and amount <> 0").collect():
        for s in lines[b.entity_id, b.amount]:
            if abs((s.date - b.date).days) <= 5:
                waits = [(arrived["ledger_lines"][b.row_id] - b.date).days, (arrived["bank_lines"][s.line_id] - s.date).days]
                (late if max(waits) > 30 else want).add((b.row_id, s.line_id, b.entity_id, b.amount, (s.date - b.date).days))
    got = _as_set(bank_candidates(spark, data_dir))
    assert want <= got <= want | late and len(want) > 50


def test_an_amount_of_every_day_meets_its_neighbours_only(spark, tmp_path):
    spark.createDataFrame([(1, "1010", "Bank", "Asset")], "entity_id long, account_code string, account_name string, account_type string").write.parquet(f"{tmp_path}/chart_accounts.parquet")
    days = spark.range(200).selectExpr("id", "1L as entity_id", "date_add(date'1969-10-01', cast(id as int)) as date", "cast(9 as decimal(18,2)) as amount", "timestamp_ntz'2025-01-01 00:00:00' as loaded_at")
    days.selectExpr("id as row_id", "entity_id", "date", "'1010' as account_code", "amount as debit", "cast(null as decimal(18,2)) as credit", "loaded_at").write.parquet(f"{tmp_path}/ledger_lines.parquet")
    days.selectExpr("id as line_id", "entity_id", "date", "amount as bank_credit", "cast(null as decimal(18,2)) as bank_debit", "loaded_at").write.parquet(f"{tmp_path}/bank_lines.parquet")
    got = sorted((r.row_id, r.line_id) for r in bank_candidates(spark, str(tmp_path)).collect())
    assert got == [(b, s) for b in range(200) for s in range(200) if abs(b - s) <= 5]


def test_a_date_far_ahead_drops_no_later_pair(spark, tmp_path):
    # Made up for the test: a bank line dated 2099 arrives before a pair that belongs together.
    spark.createDataFrame([(1, "1010", "Bank", "Asset")], "entity_id long, account_code string, account_name string, account_type string").write.parquet(f"{tmp_path}/chart_accounts.parquet")

    def arrive(row, date, loaded):
        spark.createDataFrame([(row, 1, date, "1010", Decimal(row), None, loaded)], "row_id long, entity_id long, date date, account_code string, debit decimal(18,2), credit decimal(18,2), loaded_at timestamp_ntz").write.mode("append").parquet(f"{tmp_path}/ledger_lines.parquet")
        spark.createDataFrame([(row, 1, date, Decimal(row), None, loaded)], "line_id long, entity_id long, date date, bank_credit decimal(18,2), bank_debit decimal(18,2), loaded_at timestamp_ntz").write.mode("append").parquet(f"{tmp_path}/bank_lines.parquet")
        return {r.row_id for r in bank_candidates(spark, str(tmp_path)).collect()}

    arrive(1, dt.date(2099, 1, 1), dt.datetime(2025, 1, 1))
    assert arrive(2, dt.date(2025, 1, 2), dt.datetime(2025, 1, 3)) == {1, 2}


def test_copies_are_dropped_across_batches_and_restarts(spark, tmp_path):
    # Made up for the test: a posting sent three times, and one that differs in an empty field only.
    schema = "row_id long, entity_id long, txn_no string, voucher_no string, date date, account_code string, debit decimal(18,2), credit decimal(18,2), narration string, loaded_at timestamp_ntz"

    def arrive(*rows):
        rows = [(i, 1, "T", voucher, dt.date(2025, 1, 1), "1010", Decimal("1.50"), None, 'say "hi"\n é', loaded) for i, voucher, loaded in rows]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/ledger_lines.parquet")
        return sorted(deduplicated_lines(spark, str(tmp_path)).collect())

    first = arrive((2, "V", dt.datetime(2025, 1, 3)), (1, "V", dt.datetime(2025, 1, 2, 0, 0, 0, 7)), (3, None, dt.datetime(2025, 1, 3)))
    assert [r.row_id for r in first] == [1, 3]
    assert first[0] == spark.read.parquet(f"{tmp_path}/ledger_lines.parquet").where("row_id = 1").first()
    assert [r.row_id for r in arrive((4, "V", dt.datetime(2025, 1, 30)), (5, "W", dt.datetime(2025, 1, 30)))] == [1, 3, 5]
