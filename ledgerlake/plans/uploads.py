"""Upload jobs: fingerprint, detect, map, land, validate and gate every raw
file, and keep an append-only audit trail of what was done with each."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, code_key, parse_amount, parse_date, sanitize_text
from ledgerlake.operators import uploads as up
from ledgerlake.operators import validation as val
from ledgerlake.operators.mapping import latest_decisions, reference_codes, remembered
from ledgerlake.operators.numbering import numbered
from ledgerlake.plans.common import Job, write_partitioned, write_version
from ledgerlake.sources.stored_table import StoredTable
from ledgerlake.sources.tables import Tables

GL_FIELDS = ["txn_no", "date", "voucher_no", "account_code", "account_name", "debit", "credit", "narration"]
TB_FIELDS = ["account_code", "account_name", "opening_debit", "opening_credit", "period_debit", "period_credit",
             "closing_debit", "closing_credit"]
BANK_FIELDS = ["date", "narration", "voucher_no", "debit", "credit", "bank_debit", "bank_credit", "bank_amount",
               "bank_balance"]


def user_uploads(t: Tables) -> DataFrame:
    return t.upload_files


def all_uploads(t: Tables) -> DataFrame:
    """Users' uploads and the files that accounting systems deliver at a period's end, as one table."""
    return t.upload_files.unionByName(t.period_exports.drop("period_end"))


class UploadInputs:
    """Per-file detection results and landed rows of one dataset's uploads.

    ``files`` picks the raw files from the dataset's tables.  ``overrides`` are
    users' corrections of the header mapping, see ``operators.uploads.overridden``.
    """

    def __init__(self, spark: SparkSession, base: str, files: Callable[[Tables], DataFrame] = user_uploads, overrides=()):
        self.job = Job(spark, base)
        self.t = self.job.t
        self.files = files(self.t)
        # Parse each file once: per-file header results and the exploded data
        # lines are written to a staging table, which cuts the lineage of the
        # text-parsing expressions before the many checks that read them.  The
        # folder is this run's own, so jobs over one dataset can run together.
        stage = f"{self.job.out('upload_stage')}/{uuid.uuid4().hex}"
        full = up.overridden(up.file_headers(self.files), overrides).persist()
        info, lines = full.drop("lines"), up.data_lines(full)
        info.write.parquet(f"{stage}/files")
        lines.write.parquet(f"{stage}/lines")
        full.unpersist()
        self.info = spark.read.schema(info.schema).parquet(f"{stage}/files")
        self.lines = spark.read.schema(lines.schema).parquet(f"{stage}/lines")
        self.landed = up.landed_rows(self.lines)

    def landed_of(self, ftype: str, fields: list[str]) -> DataFrame:
        return self.landed.where(F.col("detected_type") == ftype).select(
            "file_id", "entity_id", "file_name", "line_no", *fields)

    @property
    def gl(self) -> DataFrame:
        return self.landed_of("general_ledger", GL_FIELDS)

    def checks(self) -> DataFrame:
        return val.row_checks(self.gl, self.info)

    def unknown(self) -> DataFrame:
        return val.val_unknown_codes(self.gl, self.t.chart_accounts, self.t.reference_accounts, self.t.mapping_decisions)

    def unmapped(self) -> DataFrame:
        """Per file and distinct code: not in the reference chart and not
        remembered for the file's source key or globally."""
        rows = self.landed.select(
            "file_id", "file_name", "detected_type", code_key("account_code").alias("code")
        ).where(F.col("code") != "")
        files = self.info.where(F.array_contains("present", F.lit("account_code"))).select("file_id")
        codes = rows.join(files, "file_id").select(
            "file_id", "code",
            F.concat(F.col("detected_type"), F.lit("::"), F.lower(F.trim("file_name"))).alias("source_key"),
        ).distinct()
        ref = reference_codes(self.t.reference_accounts).select("code")
        latest = latest_decisions(self.t.mapping_decisions)
        r = remembered(codes.join(ref, "code", "left_anti"), latest)
        return r.where(F.col("remembered").isNull()).select("file_id", "code", F.lit("ERROR").alias("severity"))

    def report(self) -> DataFrame:
        checks = self.checks()
        return val.validation_report(
            self.info, checks, val.unbalanced(self.gl), val.val_duplicates(self.gl, self.info), self.unknown(),
            up.missing_fields(self.info),
        )

    def gate(self, report: DataFrame | None = None) -> DataFrame:
        """Which ledger files are blocked, from their validation ``report`` if it is at hand."""
        rep = self.report() if report is None else report
        unm = self.unmapped().groupBy("file_id").agg(F.count(F.lit(1)).alias("unmapped"))
        j = rep.join(unm, "file_id", "left")
        errors = F.col("errors")
        unmapped = F.coalesce("unmapped", F.lit(0)).cast("bigint")
        reason = (F.when((errors > 0) & (unmapped > 0), "errors_and_unmapped").when(errors > 0, "errors")
                  .when(unmapped > 0, "unmapped"))
        return j.select("file_id", errors.alias("errors"), unmapped.alias("unmapped"),
                        ((errors > 0) | (unmapped > 0)).alias("blocked"), reason.alias("reason"))


def file_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    return up.fingerprints(Job(spark, base).t.upload_files)


def detect_header_row(spark: SparkSession, base: str) -> DataFrame:
    return UploadInputs(spark, base).info.select("file_id", "header_line", "recognised")


def map_headers(spark: SparkSession, base: str) -> DataFrame:
    return up.header_mapping(UploadInputs(spark, base).info)


def detect_file_type(spark: SparkSession, base: str) -> DataFrame:
    return UploadInputs(spark, base).info.select("file_id", "detected_type", "confidence")


def file_quality(spark: SparkSession, base: str) -> DataFrame:
    u = UploadInputs(spark, base)
    return up.file_quality(u.info, u.lines)


def missing_fields(spark: SparkSession, base: str) -> DataFrame:
    return up.missing_fields(UploadInputs(spark, base).info)


def detect_role(spark: SparkSession, base: str) -> DataFrame:
    return up.detect_role(Job(spark, base).t.upload_files)


def landed_gl_rows(spark: SparkSession, base: str) -> DataFrame:
    return UploadInputs(spark, base).gl.drop("entity_id", "file_name")


def coerce_amounts(spark: SparkSession, base: str) -> DataFrame:
    return val.coerce_amounts(UploadInputs(spark, base).gl)


def landed_bank_rows(spark: SparkSession, base: str) -> DataFrame:
    return bank_rows(UploadInputs(spark, base)).drop("entity_id")


def bank_rows(u: UploadInputs) -> DataFrame:
    """Rows of uploaded bank statements as dated signed amounts with balances."""
    rows = u.landed_of("bank_statement", BANK_FIELDS).join(u.info.select("file_id", "present"), "file_id")

    def has(field):
        return F.array_contains("present", F.lit(field))

    layout = (F.when(has("bank_debit") | has("bank_credit"), "withdrawal_deposit")
              .when(has("debit") | has("credit"), "debit_credit")
              .when(has("bank_amount"), "amount"))
    amt = {f: parse_amount(f) for f in ["debit", "credit", "bank_debit", "bank_credit", "bank_amount", "bank_balance"]}
    amount = (F.when(layout == "withdrawal_deposit", amt["bank_credit"] - amt["bank_debit"])
              .when(layout == "debit_credit", amt["credit"] - amt["debit"])
              .when(layout == "amount", amt["bank_amount"]))
    bad = (F.when(layout == "withdrawal_deposit", val_bad("bank_credit") | val_bad("bank_debit"))
           .when(layout == "debit_credit", val_bad("credit") | val_bad("debit"))
           .when(layout == "amount", val_bad("bank_amount")).otherwise(F.lit(False)) | val_bad("bank_balance"))
    return rows.select("file_id", "entity_id", "line_no", layout.alias("layout"), parse_date("date").alias("date"), "narration",
                       amount.cast(TOTAL).alias("amount"), amt["bank_balance"].cast(TOTAL).alias("balance"),
                       bad.alias("bad"))


def val_bad(field: str):
    from ledgerlake.functions.columns import amount_is_bad

    return amount_is_bad(field)


def val_missing(spark: SparkSession, base: str) -> DataFrame:
    return val.val_missing(UploadInputs(spark, base).checks())


def val_non_numeric(spark: SparkSession, base: str) -> DataFrame:
    return val.val_non_numeric(UploadInputs(spark, base).checks())


def val_dual_zero(spark: SparkSession, base: str) -> DataFrame:
    return val.val_dual_zero(UploadInputs(spark, base).checks())


def val_dates(spark: SparkSession, base: str) -> DataFrame:
    return val.val_dates(UploadInputs(spark, base).checks())


def val_duplicates(spark: SparkSession, base: str) -> DataFrame:
    u = UploadInputs(spark, base)
    return val.val_duplicates(u.gl, u.info)


def val_unknown_codes(spark: SparkSession, base: str) -> DataFrame:
    return UploadInputs(spark, base).unknown()


def val_unmapped(spark: SparkSession, base: str) -> DataFrame:
    return UploadInputs(spark, base).unmapped()


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    return UploadInputs(spark, base).report()


def process_gate(spark: SparkSession, base: str) -> DataFrame:
    return UploadInputs(spark, base).gate()


def tb_upload_check(spark: SparkSession, base: str) -> DataFrame:
    u = UploadInputs(spark, base)
    tb_files = u.info.where(F.col("detected_type") == "trial_balance").select("file_id")
    res = val.tb_upload_check(u.landed_of("trial_balance", TB_FIELDS))
    zero = F.lit(0).cast(TOTAL)
    return tb_files.join(res, "file_id", "left").select(
        "file_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("opening_diff", zero).alias("opening_diff"), F.coalesce("period_diff", zero).alias("period_diff"),
        F.coalesce("closing_diff", zero).alias("closing_diff"),
        F.coalesce("accounts_off", F.lit(0)).cast("bigint").alias("accounts_off"),
        F.coalesce("balanced", F.lit(True)).alias("balanced"),
    )


AUDIT_COLUMNS = ["file_id", "file_hash", "prior_upload", "header_line", "detected_type", "confidence", "rows",
                 "column_count", "validation_status", "errors", "warnings", "outcome", "rows_landed"]


def audit_records(u: UploadInputs, report: DataFrame) -> DataFrame:
    """One audit row per upload: detection, validation, gate and outcome."""
    fp = up.fingerprints(u.files).select("file_id", "file_hash", (F.col("earlier_uploads") > 0).alias("prior_upload"))
    rows = u.landed.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    rep = report.select("file_id", "status", F.col("errors").alias("v_errors"), F.col("warnings").alias("v_warnings"))
    gate = u.gate(report).select("file_id", "blocked")
    j = (u.info.select("file_id", "header_line", "detected_type", "confidence", "column_count")
         .join(fp, "file_id").join(rows, "file_id", "left").join(rep, "file_id", "left").join(gate, "file_id", "left"))
    outcome = (F.when(F.coalesce("blocked", F.lit(False)), "blocked").when(F.col("detected_type") == "other", "skipped")
               .otherwise("processed"))
    nrows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return j.select(
        "file_id", "file_hash", "prior_upload", "header_line", "detected_type", "confidence", nrows.alias("rows"),
        "column_count",
        F.when(F.col("detected_type") == "general_ledger", F.col("status")).otherwise("not_checked").alias("validation_status"),
        F.coalesce("v_errors", F.lit(0)).cast("bigint").alias("errors"),
        F.coalesce("v_warnings", F.lit(0)).cast("bigint").alias("warnings"),
        outcome.alias("outcome"),
        F.when(outcome == "processed", nrows).otherwise(F.lit(0)).cast("bigint").alias("rows_landed"),
    )


AUDIT_TRAIL = (
    "file_id bigint, file_hash string, prior_upload boolean, header_line int, detected_type string, confidence double, rows bigint, "
    "column_count int, validation_status string, errors bigint, warnings bigint, outcome string, rows_landed bigint, recorded_at timestamp"
)


def audit_trail(job: Job) -> tuple[StoredTable, StoredTable]:
    """The audit records kept, and the ids of all files ever recorded, which stay when old records are removed."""
    return StoredTable(job.spark, job.out("audit_trail/records"), AUDIT_TRAIL), StoredTable(job.spark, job.out("audit_trail/recorded"), "file_id bigint")


def land_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Whole upload job.  Lands processed files' canonical rows per type
    (partition per file, so a re-run replaces rather than repeats), writes the
    validation issues, and appends one audit record per file never recorded
    before."""
    u = UploadInputs(spark, base)
    job = u.job
    report = write_version(u.report(), job.out("validation_report"))
    audit = write_version(audit_records(u, report), job.out("audit_run"))
    processed = audit.where(F.col("outcome") == "processed").select("file_id", "detected_type")
    landed = u.landed.join(processed, ["file_id", "detected_type"], "left_semi")
    write_partitioned(landed, job.out("landed"), ["detected_type", "file_id"])
    trail, recorded = audit_trail(job)
    # Records first: a run that stops before the ids are noted finds them in the trail.
    known = recorded.read().union(trail.read().select("file_id")).distinct()
    new = write_version(audit.join(known, "file_id", "left_anti"), job.out("audit_new"))
    trail.append(new.withColumn("recorded_at", F.current_timestamp()))
    recorded.append(audit.select("file_id").join(recorded.read(), "file_id", "left_anti"))
    return audit.select(*AUDIT_COLUMNS)


def _audit_with_uploader(spark: SparkSession, base: str) -> DataFrame:
    audit = land_uploads(spark, base)
    files = Job(spark, base).t.upload_files.select("file_id", "uploaded_by", "uploaded_at")
    return audit.join(files, "file_id")


def audit_summary(spark: SparkSession, base: str) -> DataFrame:
    a = _audit_with_uploader(spark, base)
    return a.groupBy("uploaded_by").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.count(F.when(F.col("outcome") == "processed", 1)).alias("processed"),
        F.count(F.when(F.col("outcome") == "blocked", 1)).alias("blocked"),
        F.count(F.when(F.col("outcome") == "skipped", 1)).alias("skipped"),
        F.countDistinct("file_hash").alias("distinct_files"),
        F.count(F.when(F.col("prior_upload"), 1)).alias("repeats"),
        F.max("uploaded_at").alias("last_upload"),
    )


def audit_retention(spark: SparkSession, base: str, keep: int = 500) -> DataFrame:
    """Keeps the newest ``keep`` audit records of each uploader and removes the others from the trail."""
    land_uploads(spark, base)
    job = Job(spark, base)
    trail = audit_trail(job)[0]
    files = job.t.upload_files.select("file_id", "uploaded_by", "uploaded_at")
    newest = Window.partitionBy("uploaded_by").orderBy(F.desc("uploaded_at"), F.desc("file_id"))
    kept = trail.read().join(files, "file_id").withColumn("place", F.row_number().over(newest)).where(F.col("place") <= keep)
    trail.replace(kept.drop("place", "uploaded_by", "uploaded_at"))
    return trail.read().join(files, "file_id").select("file_id", "uploaded_by", "uploaded_at", "outcome")


EXPORT_COLUMNS = ["position", "uploaded", "file_id", "file_name", "detected_type", "rows", "validation_status", "errors", "warnings",
                  "outcome", "fingerprint"]


def audit_trail_export(spark: SparkSession, base: str) -> DataFrame:
    """The audit trail for download, newest upload first, as CSV that spreadsheets can open safely.

    The lines are written as text in order of position.  A long trail takes
    several files; put together in the order of their names they are one CSV
    with one header line.
    """
    audit, job = land_uploads(spark, base), Job(spark, base)
    files = job.t.upload_files.select("file_id", "uploaded_at", sanitize_text("file_name").alias("file_name"))
    rows = numbered(audit.join(files, "file_id"), [F.desc("uploaded_at"), F.desc("file_id")], "position", f"{job.out('audit_order')}/{uuid.uuid4().hex}")
    rows = rows.withColumn("uploaded", F.date_format("uploaded_at", "yyyy-MM-dd HH:mm:ss")).withColumn("fingerprint", F.substring("file_hash", 1, 12))
    rows = write_version(rows.select(*EXPORT_COLUMNS), job.out("audit_export/rows"))
    quoting = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    lines = rows.select("position", F.to_csv(F.struct(*EXPORT_COLUMNS), quoting).alias("line"))
    header = spark.createDataFrame([(0, ",".join(EXPORT_COLUMNS))], "position bigint, line string")
    lines.union(header).repartitionByRange("position").sortWithinPartitions("position").select("line").write.text(f"{job.out('audit_export/csv')}/{uuid.uuid4().hex}")
    return rows
