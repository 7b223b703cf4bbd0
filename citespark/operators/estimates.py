"""Sketch-based estimates for full-scale monitoring, where exact distinct counts
and quantiles would need a shuffle of every value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.operators.citations import counted_edges

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
# At 0.5% a 5% error is ten standard deviations away.
DISTINCT_RSD = 0.005

# Accuracy of the quantile sketch: the rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def distinct_cited_works(citing: DataFrame, cited: DataFrame) -> DataFrame:
    """Per cited journal: counted edges and the exact number of distinct works cited.

    ``citing`` has the number of ``citing_works`` per ``cited_id``, so a work that a
    third of all others cite is one row when it meets its record, and every journal's
    distinct works are plain rows to count.  Exact counting costs no more than a sketch here.
    """
    journals = cited.where(F.col("issn_l").isNotNull()).select("cited_id", "issn_l")
    return citing.join(journals, "cited_id").groupBy("issn_l").agg(
        F.sum("citing_works").cast("long").alias("edges"), F.count(F.lit(1)).cast("double").alias("distinct_cited")
    )


def approx_distinct_cited_works(edges: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per cited journal: counted edges and a HyperLogLog++ estimate of the distinct works cited.

    For edge tables that are not partitioned by cited id (a stream of edges,
    a union of shards): each map task sends one sketch per journal however
    many edges it has.  The sketch has no sparse mode, so two ids sharing a
    register can make a very small count low by one.
    """
    return counted_edges(edges).groupBy(F.col("cited_issn_l").alias("issn_l")).agg(
        F.count(F.lit(1)).alias("edges"),
        F.approx_count_distinct("cited_id", rsd).cast("double").alias("distinct_cited"),
    )


def approx_citation_quantiles(works: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per journal: works, and the median and 90th percentile of citations received."""
    rows = works.where(F.col("issn_l").isNotNull() & F.col("cited_by_count").isNotNull())
    q = F.percentile_approx("cited_by_count", [0.5, 0.9], accuracy)
    return rows.groupBy("issn_l").agg(F.count(F.lit(1)).alias("works"), q.alias("_q")).select(
        "issn_l", "works", F.col("_q")[0].cast("double").alias("median"), F.col("_q")[1].cast("double").alias("p90")
    )
