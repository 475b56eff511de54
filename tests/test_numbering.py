from pyspark.sql import functions as F

from ledgerlake.operators.numbering import numbered


def test_numbers_count_on_over_partitions(spark, tmp_path):
    rows = spark.range(5000).select(F.xxhash64("id").alias("v"), F.when(F.col("id") % 7 > 0, F.col("id").cast("string")).alias("s"))
    got = numbered(rows, [F.col("s").desc_nulls_last(), F.col("v")], "place", f"{tmp_path}/a").collect()
    want = sorted(rows.collect(), key=lambda r: r.v)
    want.sort(key=lambda r: r.s or "", reverse=True)
    assert [(r.v, r.s) for r in sorted(got, key=lambda r: r.place)] == [tuple(r) for r in want]
    assert sorted(r.place for r in got) == list(range(1, 5001))


def test_an_empty_table(spark, tmp_path):
    assert numbered(spark.range(0), [F.col("id")], "place", f"{tmp_path}/b").count() == 0
