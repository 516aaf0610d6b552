"""Operators against brute force on small frames that include nulls, ties and a hot group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rookery.operators.numbering import number_rows
from rookery.operators.ranking import competition_rank, lower_count_for


def _frame(spark, n=400, seed=7):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        group = 0 if rnd.random() < 0.4 else rnd.randint(1, 5)  # group 0 holds a large share
        rating = None if rnd.random() < 0.1 else rnd.choice([1500, 1600, 1700, 1800, 1900])
        data.append((i, group, rating))
    return spark.createDataFrame(data, "id long, grp int, rating int")


def test_number_rows_matches_row_number(spark):
    df = _frame(spark)
    order = [F.col("rating").desc_nulls_last(), F.col("id").asc()]
    got = number_rows(df, order, "n", partition_by=["grp"], slices=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_number_rows_global_with_start(spark):
    df = _frame(spark, n=123)
    got = number_rows(df, [F.col("id")], "n", start=1001, slices=5)
    assert sorted(r.n for r in got.collect()) == list(range(1001, 1124))
    assert all(r.n == r.id + 1001 for r in got.collect())


def test_number_rows_empty(spark):
    df = spark.createDataFrame([], "id long")
    assert number_rows(df, [F.col("id")], "n").count() == 0


def test_competition_rank_matches_rank(spark):
    df = _frame(spark)
    got = competition_rank(df, ["grp"], [("rating", True)], "rk")
    want = df.withColumn("rk", F.rank().over(
        Window.partitionBy("grp").orderBy(F.col("rating").desc_nulls_last())))
    assert sorted(got.collect()) == sorted(want.collect())


def test_lower_count_counts_nulls_lowest(spark):
    df = _frame(spark)
    values = spark.createDataFrame([(1700,), (1500,), (None,)], "rating int")
    got = {r.rating: r.below for r in lower_count_for(values, df, "rating", "below").collect()}
    ratings = [r.rating for r in df.collect()]
    nulls = sum(r is None for r in ratings)
    for v in (1700, 1500):
        assert got[v] == nulls + sum(1 for r in ratings if r is not None and r < v)
    assert got[None] == 0


def test_results_ignore_input_partitioning(spark):
    df = _frame(spark)
    order = [F.col("rating").desc_nulls_last(), F.col("id").asc()]
    a = number_rows(df.repartition(1), order, "n", partition_by=["grp"]).collect()
    b = number_rows(df.repartition(13), order, "n", partition_by=["grp"]).collect()
    assert sorted(a) == sorted(b)
