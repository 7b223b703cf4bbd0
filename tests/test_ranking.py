from pyspark.sql import functions as F

from citespark.functions.ranking import count_top_n, global_rank, latest_per_key, top_n_per_group


def test_latest_per_key_keeps_newest(spark):
    df = spark.createDataFrame([("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("b", 2, "only")], "k string, t int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "t").collect())
    assert got == [("a", 3, "new"), ("b", 2, "only")]


def test_count_top_n_breaks_ties_by_name(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "a", "c", "c", "b", "a", None, None, None]], "n string")
    got = [tuple(r) for r in count_top_n(df, "n", 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2)]


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("g", "x", 3), ("g", "y", 5), ("g", "z", 5), ("h", "x", 1)], "g string, n string, c int")
    got = top_n_per_group(df, ["g"], [F.col("c").desc(), F.col("n")], 2).select("g", "n", "rank").collect()
    assert sorted(tuple(r) for r in got) == [("g", "y", 1), ("g", "z", 2), ("h", "x", 1)]


def test_global_rank_matches_a_single_sort(spark):
    rows = [(i % 7, f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "c int, k string").repartition(13)
    order = [F.col("c").desc(), F.col("k").asc()]
    ranked = {r["k"]: r["rank"] for r in global_rank(df, order, partitions=5).collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert [ranked[k] for _, k in expected] == list(range(1, 501))


def test_global_rank_is_gapless_with_more_rows_than_a_range_sample(spark):
    df = spark.range(60_000).select(
        (F.col("id") % 977).alias("c"), F.col("id").alias("k"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("payload")
    )
    ranked = global_rank(df, [F.col("c").desc(), F.col("k").asc()], partitions=7, running=("c", "total"))
    got = ranked.orderBy("rank").select("rank", "c", "k", "total").toPandas()
    assert got["rank"].tolist() == list(range(1, 60_001))
    assert got.equals(got.sort_values(["c", "k"], ascending=[False, True]).reset_index(drop=True))
    assert (got["total"] == got["c"].cumsum()).all()
