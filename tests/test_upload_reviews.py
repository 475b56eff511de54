"""Jobs on uploaded files, over a small dataset whose results are worked out by hand."""

import csv
import datetime as dt
from decimal import Decimal
from glob import glob

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import validation as val
from ledgerlake.plans import append, mapping, recon, upload_reviews, uploads
from ledgerlake.sources.appended import extended_ledger
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.streaming.upload_stream import streaming_append

FILES = "file_id long, entity_id long, file_name string, uploaded_at timestamp_ntz, uploaded_by string, content binary"
LEDGER = ("row_id long, entity_id long, txn_no string, voucher_no string, date date, post_date date, account_code string, account_name string, "
          "debit decimal(18,2), credit decimal(18,2), narration string, source string, loaded_at timestamp_ntz")
GL = "Journal No,Posting Date,Ref,GL Code,Acct Name,Dr,Cr,Memo\r\n"
TB = "Account Code,Account Name,Opening Debit,Opening Credit,Period Debit,Period Credit,Closing Debit,Closing Credit\r\n"

# Made up for the tests: the contents of uploaded files.
GOOD = GL + ("1,2025-01-02,JV-1,1010,Bank,100.00,,sale\r\n1,2025-01-02,JV-1,4000,Sales,,100.00,sale\r\n"
             "2,2025-01-03,JV-2,5200,Rent,30.00,,rent\r\n2,2025-01-03,JV-2,1010.0,Bank,,30.00,rent\r\n"
             "3,,JV-3,SUSP-01,Suspense,5.00,,\r\n3,2030-01-01,JV-3, 1010 ,Bank,,5.00,\r\n")
LATER = GL + ("1,2025-01-02,RE-1,1010,Bank,100.00,,SALE\r\n1,2025-01-02,RE-1,4000,Sales,,100.00,sale\r\n"
              "9,2025-02-01,LT-9,1010,Bank,7.00,,late\r\n9,2025-02-01,LT-9,4000,Sales,,7.00,late\r\n")
BAD = GL + ("1,2025-01-02,JV-1,,Bank,TWELVE,,a\r\n"        # line 2: no code, no number, zero, unbalanced with line 3
            "1,2025-01-02,JV-1,4000,Sales,,100.00,a\r\n"   # 3
            "2,not-a-date,JV-2,9999,Odd,5.00,5.00,b\r\n"   # 4: date, unknown code, both sides
            "3,,nan,1010,Bank,1.00,,c\r\n"                 # 5, 6: repeated, no date, unbalanced transaction 3
            "3,,nan,1010,Bank,1.00,,c\r\n"
            "4,2025-01-02,JV-4,1010,Bank,2.00,,d\r\n4,2025-01-02,JV-4,4000,Sales,,2.00,d\r\n")
BALANCES = TB + "1010,Bank,50.00,,25.00,5.00,70.00,\r\n3000,Capital,,50.00,,,,50.00\r\n4000,Sales,,,,20.00,,20.00\r\n,TOTAL,50,50,25,25,70,70\r\n"
OFF = TB + "1010,Bank,,,,,70.00,\r\n"
CHART = "Account Code,Description,Account Type\r\n1010,Bank,Asset\r\n"
BANK = "Txn Date,Details,Amount,Closing Balance\r\n2025-01-02,SALE,100.00,100.00\r\n2025-01-05,FEE,-25.00,75.00\r\n2025-01-05,FEE,-25.00,75.00\r\n2025-01-06,ODD,x,1.00\r\n"
MORE = "Txn Date,Details,Amount,Closing Balance\r\n2025-01-05,fee,-25.00,75.00\r\n,INTEREST,1.00,\r\n"
STATEMENT = "Date,Details\r\n2025-01-01,=1+1\r\n"


@pytest.fixture
def bank():
    """More files among the users' uploads."""
    return ()


@pytest.fixture
def base(spark, tmp_path, bank):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/data/{name}.parquet")

    def files(*contents):
        return [(i, 1, name, dt.datetime(2025, 3, 1, 0, 0, i, 999), "clerk" if i % 2 else "lead", bytearray(text.encode())) for i, name, text in contents]

    table("upload_files", files((1, "gl.csv", GOOD), (2, "-gl, \"copy\".csv", GOOD), (3, "bad.csv", BAD), (4, "empty gl.csv", GL), (5, "chart.csv", CHART), (6, "notes.csv", STATEMENT), *bank), FILES)
    delivered = [(*r, dt.date(2025, 2, 28)) for r in files((11, "late.csv", LATER), (12, "tb.csv", BALANCES), (13, "tb off.csv", OFF))]
    table("period_exports", delivered, FILES + ", period_end date")
    table("chart_accounts", [(1, c, n, t) for c, n, t in (("1010", "Bank", "Asset"), ("4000", "Sales", "Revenue"), ("5200", "Rent", "Expense"), ("SUSP-01", "Suspense", None), ("3000", "Capital", "Equity"))],
          "entity_id long, account_code string, account_name string, account_type string")
    table("reference_accounts", [(c, c, "Asset", None, None) for c in ("1010", "3000", "4000", "5200")], "account_code string, account_name string, account_type string, bs_category string, pl_category string")
    table("mapping_decisions", [(1, None, "SUSP-01", "Expense", None, "lead", dt.datetime(2025, 1, 1)), (2, None, "SUSP-01", "Asset", None, "lead", dt.datetime(2024, 1, 1))],
          "decision_id long, source_key string, account_code string, category string, account_name string, decided_by string, confirmed_at timestamp_ntz")
    table("ledger_lines", [(1, 1, "1", "JV-1", dt.date(2025, 1, 2), None, "1010", "Bank", Decimal(100), None, "Sale", "system", dt.datetime(2025, 1, 2))], LEDGER)
    table("opening_balances", [(1, "1010", "Bank", Decimal(1), None)], "entity_id long, account_code string, account_name string, opening_debit decimal(18,2), opening_credit decimal(18,2)")
    table("bank_lines", [(1, 1, "A", dt.date(2025, 1, 2), None, " sale", None, Decimal(100), Decimal(100), dt.datetime(2025, 1, 3))],
          "line_id long, entity_id long, bank_account string, date date, reference string, narration string, bank_debit decimal(18,2), bank_credit decimal(18,2), bank_balance decimal(18,2), loaded_at timestamp_ntz")
    spark.conf.set("spark.ledgerlake.output.dir", f"{tmp_path}/out")
    yield f"{tmp_path}/data"
    spark.conf.unset("spark.ledgerlake.output.dir")


#: File 1 repeats a ledger line; file 11 repeats a line of each under another voucher.
APPENDED = {(1, 3): "New", (1, 4): "New", (1, 5): "New", (1, 6): "New", (1, 7): "New", (11, 2): "Possible", (11, 3): "Possible", (11, 4): "New", (11, 5): "New"}


def test_files_of_both_tables_are_appended_once(spark, base, monkeypatch):
    append_rows, calls = StoredTable.append, []

    def stopping(at):
        def run(table, rows):
            calls.append(table.path)
            if len(calls) == at:
                raise KeyboardInterrupt
            return append_rows(table, rows)
        return run

    for at in (1, 3):  # stopped before the rows are committed, then between the rows and the record of their files
        monkeypatch.setattr(StoredTable, "append", stopping(at))
        with pytest.raises(KeyboardInterrupt):
            append.append_ledger(spark, base)
        assert extended_ledger(spark, base).count() == (1 if at == 1 else 1 + len(APPENDED))
    monkeypatch.undo()
    for _ in range(2):
        got = {(r.file_id, r.line_no): r.dup_class for r in append.append_ledger(spark, base).collect()}
        assert got == APPENDED
    outcomes = {r.file_id: r.outcome for r in append.AppendedLines(spark, base).files.read().collect()}
    assert outcomes == {1: "appended", 2: "repeated", 3: "blocked", 4: "appended", 5: "no ledger", 6: "no ledger", 11: "appended", 12: "no ledger", 13: "no ledger"}
    streamed = {(r.file_id, r.line_no): r.dup_class for r in streaming_append(spark, base).collect()}
    assert streamed == APPENDED
    assert streaming_append(spark, base).count() == len(APPENDED)


@pytest.mark.parametrize("bank", [((7, "bank.csv", BANK), (8, "again.csv", BANK), (9, "more.csv", MORE))])
def test_each_bank_movement_is_imported_once(spark, base, monkeypatch):
    append_rows = StoredTable.append
    monkeypatch.setattr(StoredTable, "append", lambda table, rows: 1 / 0 if table.path.endswith("files") else append_rows(table, rows))
    with pytest.raises(ZeroDivisionError):
        recon.import_bank_statements(spark, base)
    monkeypatch.undo()
    for _ in range(2):
        got = recon.import_bank_statements(spark, base).collect()
        assert {(r.file_id, r.line_no, r.amount) for r in got} == {(7, 3, -25), (7, 4, -25), (9, 3, 1)}
    job = uploads.Job(spark, base)
    assert {r.file_id: r.rows_added for r in recon.imported_lines(job)[1].read().collect()} == {6: 0, 7: 2, 8: 0, 9: 1}
    last = spark.read.parquet(max(glob(f"{job.out('recon_imported_items')}/version=*")))
    assert {(r.side, r.bucket, r["count"]) for r in last.groupBy("side", "bucket").count().collect()} == {("book", "exact", 1), ("statement", "exact", 1), ("statement", "statement_only", 3)}


@pytest.mark.parametrize("bank", [((7, "bank.csv", BANK),)])
def test_statements_are_imported_whatever_the_keys_of_their_files(spark, base):
    files, far = spark.read.parquet(f"{base}/upload_files.parquet"), (1 << 63) - 10
    files.withColumn("file_id", F.col("file_id") + far - 7).write.parquet(f"{base}-far/upload_files.parquet")
    for name in ("bank_lines", "ledger_lines", "chart_accounts", "opening_balances"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{base}-far/{name}.parquet")
    assert {(r.file_id, r.line_no) for r in recon.import_bank_statements(spark, f"{base}-far").collect()} == {(far, 3), (far, 4)}
    items = spark.read.parquet(max(glob(f"{uploads.Job(spark, f'{base}-far').out('recon_imported_items')}/version=*")))
    entries = [r.entry_id for r in items.where("side = 'statement'").orderBy("entry_id").collect()]
    assert entries[0] == 1 and len(set(entries)) == 3


def test_ledger_jobs_see_appended_lines_when_asked(spark, base):
    append.append_ledger(spark, base)
    tables = uploads.Job(spark, base).t
    assert tables.ledger_lines.count() == 1
    spark.conf.set("spark.ledgerlake.ledger.appended", "true")
    try:
        lines = tables.ledger_lines
        assert lines.count() == lines.select("row_id").distinct().count() == 1 + len(APPENDED)
    finally:
        spark.conf.unset("spark.ledgerlake.ledger.appended")


def test_each_accepted_file_is_a_dataset(spark, base):
    got = {r.file_id: tuple(r)[1:] for r in upload_reviews.upload_datasets(spark, base).collect()}
    ledger = (1, "general_ledger", 4, 0, False, Decimal(100), Decimal(65), Decimal(65), True)
    assert got == {
        1: ledger, 2: ledger, 11: (1, "general_ledger", 2, 0, False, Decimal(107), Decimal(107), Decimal(107), True),
        12: (1, "trial_balance", 3, 0, True, Decimal(20), Decimal(20), Decimal(70), True),
    }


def test_rows_with_issues_are_set_aside(spark, base):
    got = {(r.file_id, r.line_no): (r.issues, r.severity) for r in upload_reviews.quarantine_rows(spark, base).collect()}
    journal, dates = "unbalanced_journals", "val_dates::missing_dates"
    assert {k: v for k, v in got.items() if k[0] == 3} == {
        (3, 2): ([journal, "val_dual_zero::zero_value_entry", "val_missing::account_code", "val_non_numeric::debit"], "ERROR"),
        (3, 3): ([journal], "ERROR"),
        (3, 4): (["val_dates::invalid_dates", "val_dual_zero::dual_sided_entry", "val_unknown_codes"], "ERROR"),
        (3, 5): ([journal, dates, "val_duplicates"], "ERROR"),
        (3, 6): ([journal, dates, "val_duplicates"], "ERROR"),
    }
    assert got[4, 1] == (["empty_file"], "ERROR")
    assert got[1, 6] == ([dates], "WARNING")


def test_issues_of_rows_add_up_to_the_counts_of_files(spark, data_dir):
    u = uploads.UploadInputs(spark, data_dir, uploads.all_uploads)
    checks = u.checks()
    name = lambda query, column: F.concat(F.lit(query + "::"), column)
    want = (
        val.val_missing(checks).select("file_id", name("val_missing", "field").alias("issue"), "count")
        .union(val.val_non_numeric(checks).select("file_id", name("val_non_numeric", "field"), "count"))
        .union(val.val_dual_zero(checks).select("file_id", name("val_dual_zero", "check_name"), "count"))
        .union(val.val_dates(checks).select("file_id", name("val_dates", "check_name"), "count"))
        .union(val.val_duplicates(u.gl, u.info).select("file_id", F.lit("val_duplicates"), "rows"))
        .union(u.unknown().groupBy("file_id").agg(F.sum("rows").alias("n")).select("file_id", F.lit("val_unknown_codes"), "n"))
    )
    rows = upload_reviews.quarantine_rows(spark, data_dir)
    got = rows.select("file_id", F.explode("issues").alias("issue")).where("issue not in ('unbalanced_journals', 'empty_file')").groupBy("file_id", "issue").count()
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}


def test_overrides_change_the_fields_of_headers(spark, base, data_dir):
    rows = {(r.file_id, r.col_no, r.field): (r.header, r.auto_field, r.required, r.status) for r in upload_reviews.mapping_review(spark, base).collect()}
    assert {k[1:]: v for k, v in rows.items() if k[0] == 5} == {
        (1, "account_code"): ("Account Code", "account_code", True, "matched"), (2, "account_name"): ("Description", "narration", True, "matched"),
        (3, "account_type"): ("Account Type", "account_type", True, "matched")}
    landed = upload_reviews.UploadInputs(spark, base, uploads.all_uploads, [(None, " memo ", "account_name"), (None, "MEMO", "voucher_no")]).landed
    assert landed.where("file_id = 11 and line_no = 4").select("voucher_no", "narration").first() == ("LT-9", None)
    with pytest.raises(ValueError, match="no such"):
        upload_reviews.mapping_review(spark, base, [(None, "Memo", "no such")])
    plain = upload_reviews.mapping_review(spark, data_dir, ()).where("status = 'not found'").groupBy("file_id").agg(F.sort_array(F.collect_list("field")).alias("f"))
    missing = uploads.up.missing_fields(uploads.UploadInputs(spark, data_dir, uploads.all_uploads).info).where("n_missing > 0").select("file_id", F.sort_array("missing"))
    assert {(r[0], *r[1]) for r in plain.collect()} == {(r[0], *r[1]) for r in missing.collect()}


def test_the_audit_trail_reads_back_in_order(spark, base, tmp_path):
    rows = sorted(uploads.audit_trail_export(spark, base).collect(), key=lambda r: r.position)
    assert [(r.position, r.file_id, r.uploaded) for r in rows[:2]] == [(1, 6, "2025-03-01 00:00:06"), (2, 5, "2025-03-01 00:00:05")]
    assert rows[4].file_name == "'-gl, \"copy\".csv"
    files = sorted(tmp_path.glob("out/**/audit_export/csv/*/part-*.txt"))
    with_header = list(csv.reader("".join(f.read_text() for f in files).splitlines(keepends=True)))
    assert with_header[0] == uploads.EXPORT_COLUMNS
    assert with_header[1:] == [["" if v is None else str(v) for v in r] for r in rows]


def test_old_audit_records_leave_the_trail_for_good(spark, base):
    kept = {r.file_id for r in uploads.audit_retention(spark, base, keep=2).collect()}
    assert kept == {5, 3, 6, 4}
    assert uploads.land_uploads(spark, base).count() == 6
    assert {r.file_id for r in uploads.audit_trail(uploads.Job(spark, base))[0].read().collect()} == kept


def test_a_stopped_change_leaves_the_mapping_table_as_it_was(spark, base, monkeypatch):
    before = mapping.mapping_upsert(spark, base).collect()
    assert [(r.code, r.category) for r in before] == [("SUSP-01", "Expense")]
    table = StoredTable(spark, uploads.Job(spark, base).out("mapping_table"), mapping.MAPPING_TABLE)
    monkeypatch.setattr(spark, "createDataFrame", lambda *_: 1 / 0)  # between the new rows and the commit
    with pytest.raises(ZeroDivisionError):
        table.replace(table.read().limit(0))
    monkeypatch.undo()
    assert table.read().collect() == before == mapping.mapping_upsert(spark, base).collect()


def test_reports_on_files_equal_those_worked_out_by_hand(spark, base):
    issues = ["unbalanced_journals", "unbalanced_totals", "val_dates::invalid_dates", "val_dates::missing_dates", "val_dual_zero::dual_sided_entry",
              "val_dual_zero::zero_value_entry", "val_duplicates", "val_missing::account_code", "val_non_numeric::debit", "val_unknown_codes"]
    late = ["val_dates::missing_dates"]
    report = {r.file_id: tuple(r)[1:] for r in uploads.validation_report(spark, base).collect()}
    assert report == {1: ("WARNING", 0, 1, late), 2: ("WARNING", 0, 1, late), 3: ("ERROR", 6, 4, issues), 4: ("PASS", 0, 0, [])}
    gate = {r.file_id: tuple(r)[1:] for r in uploads.process_gate(spark, base).collect()}
    assert gate == {1: (0, 0, False, None), 2: (0, 0, False, None), 3: (6, 1, True, "errors_and_unmapped"), 4: (0, 0, False, None)}
    missing = {r.file_id: r.missing for r in uploads.missing_fields(spark, base).collect()}
    assert missing == {1: [], 2: [], 3: [], 4: [], 5: ["account_name"], 6: ["bank_balance"]}
    quality = {r.file_id: tuple(r)[1:] for r in uploads.file_quality(spark, base).where("file_id in (1, 5)").collect()}
    assert quality == {1: (6, 0.1875, 1.0, "partial"), 5: (1, 0.0, 1.0, "clean")}
    summary = {r.uploaded_by: tuple(r)[1:7] for r in uploads.audit_summary(spark, base).collect()}
    assert summary == {"clerk": (3, 2, 1, 0, 3, 0), "lead": (3, 3, 0, 0, 3, 1)}
    balances = val.tb_upload_check(uploads.UploadInputs(spark, base, uploads.all_uploads).landed_of("trial_balance", uploads.TB_FIELDS)).collect()
    assert {(r.file_id, r.rows, r.opening_diff, r.period_diff, r.closing_diff, r.accounts_off, r.balanced) for r in balances} == {
        (12, 3, 0, 0, 0, 0, True), (13, 1, 0, 0, 70, 1, False)}
