"""Consecutive numbers within groups that may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with numbers from 0 in column ``name`` within each ``group``.

    Each group is cut into as many parts (by a hash of ``order``) as there are
    shuffle partitions; rows are numbered inside their part, after all rows of
    the parts before it.  ``rows`` is read twice and should be a written table.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = parted.groupBy(group, "_part").agg(F.count("*").alias("_n"))
    before = counts.select(
        group, "_part", (F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (
        parted.withColumn("_inside", inside)
        .join(before, [group, "_part"])
        .withColumn(name, F.col("_before") + F.col("_inside") - 1)
        .drop("_part", "_inside", "_before")
    )
