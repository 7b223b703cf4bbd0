"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node of its component) for every node
    of ``edges`` (columns a, b; any type that sorts).

    Each round every node takes the smallest label among itself and its
    neighbours, then its label's label, so the number of rounds grows with the
    logarithm of the longest chain.  Each round is written, which keeps plans
    short and lets adaptive execution split a node with very many edges.
    """
    both = materialize(
        edges.select("a", "b").union(edges.select("b", "a")).where(F.col("a") != F.col("b")).distinct(), "components-edges"
    )
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).withColumn("label", F.least("node", "label")),
        "components-labels",
    )
    while True:
        seen = labels.select(F.col("node").alias("b"), F.col("label").alias("near"))
        near = materialize(
            both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")), "components-near"
        )
        step = materialize(
            labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")),
            "components-step",
        )
        jump = step.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = materialize(
            step.join(jump, "label", "left").select("node", "old", F.coalesce("next", "label").alias("label")),
            "components-labels",
        )
        if labels.where(F.col("label") != F.col("old")).isEmpty():
            return labels.select("node", "label")
