"""The citation graph one hop out: reference edges and the journal-level rollups.

Two measures are kept apart throughout: *citations received* is a work's
``cited_by_count``; *citations made* counts the home works' outgoing
reference edges per cited journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.functions.columns import trimmed

COUNTERS = ("works_total", "works_oa", "works_non_oa", "citations_total", "citations_oa", "citations_non_oa")


def reference_ids(col: str = "referenced_works"):
    """Distinct trimmed, non-blank ids of a reference list, first-seen order."""
    return F.array_distinct(F.filter(F.transform(F.col(col), lambda r: trimmed(r)), lambda r: r.isNotNull()))


def resolve_citations(works_current: DataFrame, cited_current: DataFrame) -> DataFrame:
    """One edge per distinct (citing work, referenced id), with the cited record's journal and year.

    Repeats inside a list are removed per work before the explode, so no
    shuffle is spent on them.  Pass written tables: adaptive execution splits a
    heavily cited id only when both sides of the join come straight from a shuffle.
    """
    edges = works_current.select(
        F.col("work_id").alias("citing_work_id"),
        F.col("publication_year").alias("citing_year"),
        F.coalesce(F.col("is_oa"), F.lit(False)).alias("citing_is_oa"),
        F.explode(reference_ids()).alias("cited_id"),
    )
    cited = cited_current.select(
        "cited_id",
        F.lit(True).alias("_hit"),
        F.col("issn_l").alias("cited_issn_l"),
        F.col("publication_year").alias("cited_year"),
    )
    return edges.join(cited, "cited_id", "left").select(
        "citing_work_id",
        "cited_id",
        "citing_year",
        "citing_is_oa",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("resolved"),
        "cited_issn_l",
        "cited_year",
    )


def counted_edges(edges: DataFrame) -> DataFrame:
    """Edges that count toward a journal: resolved, with a cited ISSN-L."""
    return edges.where(F.col("resolved") & F.col("cited_issn_l").isNotNull())


def works_by_journal_year(works_current: DataFrame) -> DataFrame:
    """Total, open and non-open home works per journal and publication year."""
    return (
        works_current.where(F.col("issn_l").isNotNull())
        .groupBy("issn_l", "publication_year")
        .agg(
            F.count(F.lit(1)).alias("works_total"),
            F.count_if(F.coalesce(F.col("is_oa"), F.lit(False))).alias("works_oa"),
        )
        .withColumn("works_non_oa", F.col("works_total") - F.col("works_oa"))
    )


def citations_by_journal_year(edges: DataFrame) -> DataFrame:
    """The citation matrix: counted edges per cited journal, citing year and cited year.

    A journal that receives a third of all edges is combined map-side by the
    partial aggregate before the shuffle, so it never lands whole in one task.
    """
    return (
        counted_edges(edges)
        .groupBy(F.col("cited_issn_l").alias("issn_l"), "citing_year", "cited_year")
        .agg(
            F.count(F.lit(1)).alias("citations_total"),
            F.count_if(F.col("citing_is_oa")).alias("citations_oa"),
        )
        .withColumn("citations_non_oa", F.col("citations_total") - F.col("citations_oa"))
    )


def _rollup(matrix: DataFrame, keys: list[str]) -> DataFrame:
    return matrix.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("citations_total", "citations_oa", "citations_non_oa")]
    )


def citations_by_journal_cited_year(matrix: DataFrame) -> DataFrame:
    """The matrix collapsed over citing years."""
    return _rollup(matrix, ["issn_l", "cited_year"])


def citations_by_journal(matrix: DataFrame) -> DataFrame:
    """The matrix collapsed over both years: citations made per cited journal."""
    return _rollup(matrix, ["issn_l"])


def citation_rollups(matrix: DataFrame) -> DataFrame:
    """Both rollups from one pass over the matrix; ``all_years`` marks a journal's total,
    which a row of unknown cited year is not."""
    return matrix.rollup("issn_l", "cited_year").agg(
        (F.grouping("cited_year") == 1).alias("all_years"),
        (F.grouping("issn_l") == 1).alias("_all"),
        *[F.sum(c).cast("long").alias(c) for c in ("citations_total", "citations_oa", "citations_non_oa")],
    ).where(~F.col("_all")).drop("_all")


def distinct_cited_ids(works_current: DataFrame) -> DataFrame:
    """How many distinct home works cite each referenced id.

    Ids are de-duplicated inside each list first, so the count is a plain
    partial-then-final count rather than a distinct count.
    """
    return (
        works_current.select(F.explode(reference_ids()).alias("cited_id"))
        .groupBy("cited_id")
        .agg(F.count(F.lit(1)).alias("citing_works"))
    )


def pending_reference_ids(works_current: DataFrame, cited_works: DataFrame) -> DataFrame:
    """Referenced ids that have no cited-work record yet: what a resumed lookup still fetches."""
    refs = works_current.select(F.explode(reference_ids()).alias("cited_id")).distinct()
    fetched = cited_works.select(F.col("id").alias("cited_id"))
    return refs.join(fetched, "cited_id", "left_anti")


def cited_age_profile(matrix: DataFrame) -> DataFrame:
    """Citations made per cited journal and citation age (citing year minus cited year).

    Tells journals cited for their current issues from journals cited for
    their archive, which decides between a subscription and back-file
    access.  The age is NULL when either year is unknown.  A rollup of the
    (small) citation matrix.
    """
    age = (F.col("citing_year") - F.col("cited_year")).alias("age")
    return matrix.groupBy("issn_l", age).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("citations_total", "citations_oa", "citations_non_oa")]
    )
