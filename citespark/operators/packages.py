"""What a publisher's package of journals is used for, from single journals up to the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.operators.overview import canonical_publisher

USES = ("works_total", "citations_total", "citations_closed")


def closed_citations(citing_works: DataFrame, cited_current: DataFrame) -> DataFrame:
    """Citations made per cited journal to works that open access doesn't cover.

    ``citing_works`` has the number of works citing each id, so even an id that most
    works cite is one row of the join.
    """
    closed = cited_current.where(F.col("issn_l").isNotNull() & ~F.coalesce("is_oa", F.lit(False))).select("cited_id", "issn_l")
    return citing_works.join(closed, "cited_id").groupBy("issn_l").agg(F.sum("citing_works").alias("citations_closed"))


def publisher_package_usage(merged: DataFrame, aliases: DataFrame, closed: DataFrame) -> DataFrame:
    """Works published and citations made per journal, per publisher and in all, by one grouping.

    ``level`` is 'journal', 'publisher' or 'all'.  Publishers under several names count as one;
    journals without a publisher have a row of their own at the publisher level.
    """
    named = canonical_publisher(merged.select("issn_l", "source_name", "publisher", "works_total", "citations_total"), aliases)
    rows = named.join(closed, "issn_l", "left").withColumn("citations_closed", F.coalesce("citations_closed", F.lit(0)))
    grouped = rows.rollup("publisher", "issn_l").agg(
        F.grouping_id().alias("_set"),
        F.max("source_name").alias("source_name"),
        F.count(F.lit(1)).alias("journals"),
        *[F.sum(c).cast("long").alias(c) for c in USES],
    )
    # Bits of the grouping id stand for columns summed away: issn_l 1, publisher 2.
    level = F.when(F.col("_set") == 0, "journal").when(F.col("_set") == 1, "publisher").otherwise("all")
    name = F.when(F.col("_set") == 0, F.col("source_name")).alias("source_name")
    return grouped.select(level.alias("level"), "publisher", "issn_l", name, "journals", *USES)
