import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reeltally.operators.ranking import row_number_within


def test_bucketed_numbers_equal_a_plain_window(spark):
    rng = random.Random(7)
    # One hot group holds most rows; positions have gaps and repeat across pages.
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(20)}", rng.randrange(40),
             rng.randrange(50), f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, page int, idx int, vid string")
    order = [F.col("page"), F.col("idx"), F.col("vid")]
    got = row_number_within(df, ["grp"], order, "n", bucket=F.col("page"))
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_descending_buckets(spark):
    rows = [("c", i % 9, f"v{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "grp string, t int, vid string")
    order = [F.col("t").desc(), F.col("vid").asc()]
    got = row_number_within(df, ["grp"], order, "n", bucket=F.floor(F.col("t") / 3), bucket_descending=True)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_a_group_with_very_many_pages(spark):
    # More pages than one span of buckets holds, with gaps and a page before zero.
    rows = [("hot", page * 3 - 1, i, f"v{page}-{i}") for page in range(1500) for i in range(2)]
    df = spark.createDataFrame([*rows, ("small", 7, 0, "x")], "grp string, page int, idx int, vid string")
    for descending in (False, True):
        page = F.col("page").desc() if descending else F.col("page")
        got = row_number_within(df, ["grp"], [page, F.col("idx")], "n", bucket=F.col("page"), bucket_descending=descending)
        want = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy(page, "idx")))
        assert sorted(got.collect()) == sorted(want.collect())
