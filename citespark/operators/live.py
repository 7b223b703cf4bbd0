"""Interactive reports over a selection of institutions and publication years."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.functions.columns import first_non_blank, last_path_segment
from citespark.functions.ranking import count_top_n, top_n
from citespark.operators.overview import display_title, explorer_url, mean1, pct

BROAD_CONCEPT_LEVELS = (0, 1, 2)


def live_filter_works(works: DataFrame, rors: Sequence[str], y0: int, y1: int) -> DataFrame:
    """Works with an authorship at one of ``rors``, published 1 January ``y0`` to 31 December ``y1``.

    ``works`` needs ``institution_rors`` and ``publication_date``.  An empty
    selection is rejected rather than read as "everything".
    """
    rors = [r for r in rors]
    if not rors:
        raise ValueError("select at least one institution")
    wanted = F.array(*[F.lit(r) for r in rors])
    at_home = F.arrays_overlap("institution_rors", wanted)
    in_years = F.col("publication_date").between(F.lit(date(y0, 1, 1)), F.lit(date(y1, 12, 31)))
    return works.where(in_years & F.coalesce(at_home, F.lit(False)))


def live_corpus_stats(selected: DataFrame) -> DataFrame:
    """Headline figures of a selection, list-price publication charges included."""
    agg = selected.agg(
        F.count(F.lit(1)).alias("total_works"),
        F.count_if(F.coalesce(F.col("is_oa"), F.lit(False))).alias("oa_works"),
        F.coalesce(F.sum("cited_by_count"), F.lit(0)).cast("long").alias("total_citations"),
        F.coalesce(F.sum("apc_usd"), F.lit(0.0)).alias("apc_total_usd"),
    )
    return agg.select(
        "total_works",
        "oa_works",
        pct("oa_works", "total_works").alias("oa_pct"),
        "total_citations",
        mean1("total_citations", "total_works").alias("avg_citations"),
        "apc_total_usd",
    )


def top_concepts(selected: DataFrame, n: int = 10) -> DataFrame:
    """Broad concepts (levels 0 to 2) occurring most often; a repeat in one work counts again."""
    c = selected.select(F.explode("concepts").alias("c"))
    rows = c.where(F.col("c.level").isin(*BROAD_CONCEPT_LEVELS) & F.col("c.display_name").isNotNull())
    return count_top_n(rows, F.col("c.display_name"), n)


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def venue_label() -> Column:
    """The best label a record offers for its venue, down to 'Unknown Journal'."""
    concept = F.get(F.col("concepts"), 0)["display_name"]
    issn = F.get(F.col("source_issns"), 0)
    return F.coalesce(
        _non_empty(F.col("raw_source_name")),
        _non_empty(F.substring(last_path_segment("source_id"), 1, 25)),
        F.concat(F.lit("ISSN:"), _non_empty(issn)),
        F.concat(F.lit("Topic:"), _non_empty(F.substring(concept, 1, 20))),
        F.lit("Unknown Journal"),
    )


def top_venues(selected: DataFrame, n: int = 10) -> DataFrame:
    """Venues with most selected works, each named by ``venue_label``."""
    return count_top_n(selected.select(venue_label().alias("venue")), "venue", n)


def most_cited_subset(selected: DataFrame, n: int) -> DataFrame:
    """The ``n`` most-cited works of a selection; unknown counts sort last."""
    order = [F.col("cited_by_count").desc_nulls_last(), F.col("work_id").asc()]
    return top_n(selected.select("work_id", "cited_by_count"), order, n).select(
        F.col("rank").cast("int"), "work_id", "cited_by_count"
    )


def live_oa_status() -> Column:
    """Interactive reading of a status: not open is closed; open without a status is green."""
    return F.when(F.coalesce(F.col("is_oa"), F.lit(False)), F.coalesce(F.col("raw_oa_status"), F.lit("green"))).otherwise(
        F.lit("closed")
    )


def live_oa_breakdown(selected: DataFrame) -> DataFrame:
    """Works of a selection per status, every status."""
    return selected.groupBy(live_oa_status().alias("status")).agg(F.count(F.lit(1)).alias("count"))


def live_funder_label(f: Column) -> Column:
    return F.coalesce(first_non_blank(f["name"], f["display_name"], last_path_segment(f["id"])), F.lit("Unknown Funder"))


def live_top_funders(selected: DataFrame, n: int = 10) -> DataFrame:
    """Funders mentioned most in a selection, repeats counting again."""
    m = selected.select(F.explode("funders").alias("f")).select(live_funder_label(F.col("f")).alias("name"))
    return count_top_n(m, "name", n)


def live_publication_trends(selected: DataFrame) -> DataFrame:
    """Works of a selection per publication year."""
    return selected.where("publication_year != 0").groupBy(F.col("publication_year").alias("year")).agg(F.count(F.lit(1)).alias("count"))


def live_top_cited_works(selected: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-cited works of a selection, linked to the explorer; unknown counts sort last."""
    order = [F.col("cited_by_count").desc_nulls_last(), F.col("work_id").asc()]
    return top_n(selected.select("work_id", "raw_title", "publication_year", "is_oa", "cited_by_count"), order, n).select(
        F.col("rank").cast("int"),
        display_title().alias("title"),
        F.col("publication_year").alias("year"),
        F.coalesce("is_oa", F.lit(False)).alias("is_oa"),
        F.coalesce("cited_by_count", F.lit(0)).cast("long").alias("citations"),
        explorer_url().alias("url"),
    )
