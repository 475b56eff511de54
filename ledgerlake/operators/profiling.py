"""Column profiles of ledger tables: counts, nulls, distinct values, range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType


def _as_text(c: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, DecimalType):
        return c.cast("string")  # decimals keep their scale: 12.50
    return c.cast("string")


#: Columns with fewer distinct values than this are counted exactly; above it, estimates are off by a few percent.
FEW_VALUES = 100


def _exact_if_few(df: DataFrame, estimated: DataFrame) -> DataFrame:
    """``estimated`` with exact distinct counts of columns that hold few values.

    Only columns estimated near the bound or below are read again, so the
    sets gathered are small.
    """
    rows = estimated.collect()  # one per column
    few = [r.column_name for r in rows if r.distinct_values_approx < 1.2 * FEW_VALUES]
    exact = df.agg(*[F.size(F.collect_set(F.col(f"`{c}`"))).alias(f"d{i}") for i, c in enumerate(few)]).first() if few else ()
    counts = dict(zip(few, exact, strict=True))
    return df.sparkSession.createDataFrame(
        [(*r[:-1], counts.get(r.column_name, r.distinct_values_approx)) for r in rows], estimated.schema)


def profile(df: DataFrame, table_name: str, approx: bool = False, with_duplicates: bool = True) -> DataFrame:
    """One row per column: rows, nulls, null_pct, distinct values, min, max.

    Counts, nulls and ranges come from one aggregation.  Exact distinct
    counts read one column at a time, in its own type, and repeats go before
    the shuffle.  Duplicate rows come from one grouping on all columns.
    """
    fields = [f for f in df.schema.fields if f.dataType.typeName() not in ("binary", "array", "map", "struct")]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if approx:
            aggs.append(F.approx_count_distinct(c, 0.02).alias(f"d{i}"))
        else:
            aggs.append(_as_text(F.min(c), f.dataType).alias(f"lo{i}"))
            aggs.append(_as_text(F.max(c), f.dataType).alias(f"hi{i}"))
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        parts = [F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("nulls")]
        if approx:
            parts.append(F.col(f"d{i}").cast("bigint").alias("distinct"))
        else:
            parts += [F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value")]
        rows.append(F.struct(*parts))
    out = stats.select(F.col("__rows").alias("rows"), F.explode(F.array(*rows)).alias("p")).select(
        F.lit(table_name).alias("table_name"), "p.column_name", "rows", "p.nulls",
        F.when(F.col("rows") > 0, F.col("p.nulls") / F.col("rows") * 100.0).otherwise(F.lit(0.0)).alias("null_pct"),
        *(["p.distinct"] if approx else ["p.min_value", "p.max_value"]),
    )
    if approx:
        return _exact_if_few(df, out.withColumnRenamed("distinct", "distinct_values_approx"))
    counts = [df.select(F.col(f"`{f.name}`").alias("value")).where("value is not null").distinct().agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_values")).withColumn("column_name", F.lit(f.name)) for f in fields]
    distinct = reduce(DataFrame.unionByName, counts)
    out = out.join(distinct, "column_name", "left").withColumn(
        "distinct_values", F.coalesce("distinct_values", F.lit(0).cast("bigint")))
    out = out.select("table_name", "column_name", "rows", "nulls", "null_pct", "distinct_values", "min_value",
                     "max_value")
    if with_duplicates:
        groups = df.groupBy(*[F.col(f"`{f.name}`") for f in df.schema.fields]).count()
        dups = groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
        out = out.join(dups.withColumn("table_name", F.lit(table_name)), "table_name")
    return out


def value_counts(ledger: DataFrame) -> DataFrame:
    """Rows per value of source, raw account_code and voucher prefix."""
    prefix = F.when(F.col("voucher_no").isNull(), F.lit(None)).otherwise(F.split("voucher_no", "-", 2).getItem(0))
    long = ledger.select(F.explode(F.array(
        F.struct(F.lit("source").alias("column_name"), F.col("source").alias("value")),
        F.struct(F.lit("account_code").alias("column_name"), F.col("account_code").alias("value")),
        F.struct(F.lit("voucher_prefix").alias("column_name"), prefix.alias("value")),
    )).alias("x")).select("x.column_name", "x.value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    # Every column's counts add up to the table's rows.
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "rows", (F.col("rows") / total * 100.0).alias("pct"))
