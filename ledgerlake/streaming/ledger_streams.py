"""Structured Streaming jobs over arriving ledger lines, bank lines and
uploads.

Each job reads its table as a file stream, keeps its progress in a
checkpoint under the cluster's checkpoint folder, and writes a table in the
output folder.  ``trigger(availableNow=True)`` processes what has arrived and
stops, so the same code serves a scheduled run and a continuous one; after a
stop, a restart resumes from the checkpoint without loss or repetition.
"""

from __future__ import annotations

import hashlib
import os
import pickle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlake.functions.columns import TOTAL, code_key, nz
from ledgerlake.operators.controls import manual_flag, round_flag
from ledgerlake.sources.tables import checkpoint_root, output_root, read_table

DEDUP_IDENTITY = ["entity_id", "txn_no", "voucher_no", "date", "account_code", "debit", "credit", "narration"]
DEDUP_HORIZON_DAYS = 30


def day_start(date) -> F.Column:
    """UTC midnight of a date as a timestamp, whatever the session time zone,
    so day arithmetic and one-day windows align with calendar dates."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86400)


def stream_of(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table as a file stream (schema taken from the table itself)."""
    schema = read_table(spark, base, name).schema
    # A one-character glob lets the file source watch a table stored either
    # as one Parquet file or as a directory of files.
    return spark.readStream.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def _checkpoint(spark: SparkSession, base: str, query: str) -> str:
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/ledgerlake/{tag}/{query}"


def _run(writer, spark: SparkSession, base: str, query: str) -> None:
    q = writer.option("checkpointLocation", _checkpoint(spark, base, query)).trigger(availableNow=True).start()
    q.awaitTermination()


def _overwrite_with(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def running_trial_balance(spark: SparkSession, base: str) -> DataFrame:
    """Running totals per (entity, code) as lines stream in (complete mode;
    the state is one row per account, restored from the checkpoint)."""
    lines = stream_of(spark, base, "ledger_lines")
    agg = lines.select("entity_id", code_key("account_code").alias("code"), nz("debit").alias("dr"),
                       nz("credit").alias("cr")).groupBy("entity_id", "code").agg(
        F.sum("dr").cast(TOTAL).alias("total_debit"), F.sum("cr").cast(TOTAL).alias("total_credit"),
        F.count(F.lit(1)).alias("lines"))
    path = f"{output_root(spark, base)}/stream_tb"
    _run(agg.writeStream.outputMode("complete").foreachBatch(_overwrite_with(path)), spark, base, "stream_tb")
    return spark.read.parquet(path).select(
        "entity_id", "code", "total_debit", "total_credit", "lines",
        (F.col("total_debit") - F.col("total_credit")).cast(TOTAL).alias("net"))


#: Postings are dealt into so many groups, each with one state.  The number must stay the same over restarts.
DEDUP_GROUPS = 256
EXACT_TIMES = {f"timestamp{kind}Format": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS" for kind in ("", "NTZ")}


def _first_arrivals(horizon_days: int):
    """Keeps each posting's first arrival; a group's state holds the postings of the last days and when they came."""
    def run(_, frames, state: GroupState):
        rows = pd.concat(frames).sort_values(["arrived", "row_id"]).drop_duplicates("posting")
        seen = pickle.loads(state.get[0]) if state.exists else {}
        new = rows[~rows["posting"].isin(seen.keys())]
        seen |= dict(zip(new["posting"], new["arrived"], strict=True))
        oldest = max(seen.values()) - horizon_days * 86_400_000_000
        state.update((pickle.dumps({posting: at for posting, at in seen.items() if at >= oldest}),))
        yield new[["line"]]

    return run


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """First arrival of every posting identity; later copies within the
    30-day horizon are dropped.

    Spark's state store remembers the postings of that time, by hash, and the
    checkpoint restores them after a stop.
    """
    columns = ["row_id", *DEDUP_IDENTITY, "loaded_at"]
    lines = stream_of(spark, base, "ledger_lines").select(*columns)
    posting = F.unhex(F.md5(F.to_json(F.struct(*DEDUP_IDENTITY))))  # fields without a value are left out
    keyed = lines.select(F.pmod(F.xxhash64(*DEDUP_IDENTITY), F.lit(DEDUP_GROUPS)).alias("part"), "row_id", posting.alias("posting"),
                         F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("arrived"), F.to_json(F.struct(*columns), EXACT_TIMES).alias("line"))
    kept = keyed.groupBy("part").applyInPandasWithState(_first_arrivals(DEDUP_HORIZON_DAYS), "line string", "seen binary", "append", GroupStateTimeout.NoTimeout)
    path = f"{output_root(spark, base)}/stream_dedup"
    _run(kept.select(F.from_json("line", lines.schema, EXACT_TIMES).alias("line")).select("line.*").writeStream.format("parquet").option("path", path).outputMode("append"),
         spark, base, "stream_dedup")
    return spark.read.schema(lines.schema).parquet(path)


def bank_candidates(spark: SparkSession, base: str, tolerance_days: int = 5,
                    late_days: int = DEDUP_HORIZON_DAYS) -> DataFrame:
    """All (book, statement) pairs of one entity with equal non-zero amount
    and dates at most ``tolerance_days`` apart, as both sides stream in.

    State is bounded by the time of arrival, not by the dates on the lines, so
    a wrong date in the future ends no one else's wait.  Two entries that arrive
    within ``late_days`` of their own dates, before or after, always meet.
    """
    from ledgerlake.operators.classify import classify_accounts
    from ledgerlake.operators.recon import bank_accounts

    chart = read_table(spark, base, "chart_accounts")
    banks = bank_accounts(classify_accounts(chart), chart).select("entity_id", "code")

    def side(rows: DataFrame, key: str, net, mark: str) -> DataFrame:
        rows = rows.select(key, F.col("entity_id").alias(f"{mark}_entity"), net.cast(TOTAL).alias(f"{mark}_amount"), F.col("date").alias(f"{mark}_date"),
                           F.col("loaded_at").cast("timestamp").alias(f"{mark}_at"))
        return rows.where(F.col(f"{mark}_date").isNotNull() & (F.col(f"{mark}_amount") != 0)).withWatermark(f"{mark}_at", f"{late_days} days")

    posted = stream_of(spark, base, "ledger_lines").withColumn("code", code_key("account_code")).join(banks, ["entity_id", "code"], "left_semi")
    # Both sides also meet by spans of days, or an amount that recurs all year would be compared with itself all year.
    span = 4 * tolerance_days + 1
    days = lambda date: F.floor(F.unix_date(date) / span)
    book = side(posted, "row_id", nz("debit") - nz("credit"), "b").withColumn(
        "b_span", F.explode(F.sequence(days(F.date_sub("b_date", tolerance_days)), days(F.date_add("b_date", tolerance_days)))))
    stmt = side(stream_of(spark, base, "bank_lines"), "line_id", nz("bank_credit") - nz("bank_debit"), "s").withColumn("s_span", days(F.col("s_date")))
    reach = F.expr(f"INTERVAL {2 * late_days + tolerance_days} DAYS")
    gap = F.datediff("s_date", "b_date")
    cond = ((F.col("b_entity") == F.col("s_entity")) & (F.col("b_amount") == F.col("s_amount")) & (F.col("b_span") == F.col("s_span")) & (F.abs(gap) <= tolerance_days)
            & (F.col("s_at") >= F.col("b_at") - reach) & (F.col("s_at") <= F.col("b_at") + reach))
    pairs = book.join(stmt, cond, "inner").select(
        "row_id", "line_id", F.col("b_entity").alias("entity_id"), F.col("b_amount").alias("amount"), gap.cast("int").alias("gap_days"))
    # State that was kept without the spans cannot be taken up again, so table and checkpoint are named after them.
    path = f"{output_root(spark, base)}/bank_candidates_by_span"
    _run(pairs.writeStream.format("parquet").option("path", path).outputMode("append"), spark, base, "bank_candidates_by_span")
    return spark.read.parquet(path).select("row_id", "line_id", "entity_id", "amount", "gap_days")


def daily_controls(spark: SparkSession, base: str) -> DataFrame:
    """Activity and control hits per entity and transaction day (one-day
    tumbling windows on the transaction date; late lines still count, the
    state being one row per entity-day)."""
    lines = stream_of(spark, base, "ledger_lines").where(F.col("date").isNotNull())
    amount = (nz("debit") + nz("credit")).cast(TOTAL)
    agg = lines.select("entity_id", day_start(F.col("date")).alias("ts"), amount.alias("amount"),
                       round_flag(amount).cast("int").alias("r"), manual_flag(F.col("source")).cast("int").alias("m")
                       ).groupBy("entity_id", F.window("ts", "1 day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(TOTAL).alias("amount"),
        F.sum("r").cast("bigint").alias("round_numbers"), F.sum("m").cast("bigint").alias("manual"))
    path = f"{output_root(spark, base)}/window_controls"
    _run(agg.writeStream.outputMode("complete").foreachBatch(_overwrite_with(path)), spark, base, "window_controls")
    day = F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / 86400).cast("int"))
    return spark.read.parquet(path).select(
        "entity_id", day.alias("day"), "lines", "amount", "round_numbers", "manual",
        F.dayofweek(day).isin(1, 7).alias("weekend"))
