"""Latest-record selection and ranked top-k, overall and per group.

Every ranking ends its ordering on a unique key, so results never depend on
partitioning or file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citespark.session import materialize


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str = "retrieved_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows tied on key and order are copies of each other in the landed data, so
    whichever survives the tie gives the same values.  One hash shuffle on the
    key; the dedup runs as a sort-based window inside each shuffle partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    The limit runs first (a partial top-k in every partition, then a final
    one), so the rank window only ever sees ``n`` rows.
    """
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, ranked from 1.

    Spark plans ``row_number() <= n`` with a partial group limit before the
    shuffle, so each map task forwards at most ``n`` rows per group and a hot
    group costs no more to shuffle than a cold one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def count_top_n(df: DataFrame, name: Column | str, n: int, group: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-NULL values of ``name`` as ``(rank, name, count)``, ties by name.

    With ``group`` the ranking is done inside every group.  Counting is a
    partial-then-final aggregate, so a value that fills a third of the input
    is combined map-side before it is shuffled.
    """
    name_col = F.col(name) if isinstance(name, str) else name
    counted = (
        df.select(*group, name_col.alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy(*group, "name")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = [F.col("count").desc(), F.col("name").asc()]
    if group:
        ranked = top_n_per_group(counted, list(group), order, n)
        return ranked.select(*group, F.col("rank").cast("int"), "name", "count")
    return top_n(counted, order, n).select(F.col("rank").cast("int"), "name", "count")


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    partitions: int | None = None,
    running: tuple[str, str] | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """A dense 1-based position of every row in ``order`` without gathering the table in one task.

    The rows are range-partitioned on the ordering, sorted and numbered inside
    each partition, and written; a row's rank is the number of rows in earlier
    partitions plus its position in its own.  Counting the written rows, not a
    second partitioning of the input, keeps both in step.  ``order`` must end on a
    unique key.  ``running=(column, name)`` adds the sum of ``column`` up to each row.
    Over two billion rows need ``rank_type="long"``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pos_bits = 33
    numbered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), pos_bits))
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << pos_bits) - 1))
        .drop("_mid")
    )
    numbered = materialize(numbered, "ranked")
    value = F.col(running[0]) if running else F.lit(0)
    parts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.sum("_n").over(earlier).alias("_rows"), F.sum("_sum").over(earlier).alias("_total"))
    out = numbered.join(offsets, "_part").withColumn(
        rank_col, (F.coalesce(F.col("_rows"), F.lit(0)) + F.col("_pos") + 1).cast(rank_type)
    )
    if running:
        inside = F.sum(value).over(Window.partitionBy("_part").orderBy("_pos"))
        out = out.withColumn(running[1], F.coalesce(F.col("_total"), F.lit(0)) + inside)
    return out.drop("_part", "_pos", "_rows", "_total")
