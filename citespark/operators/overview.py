"""Sections of the institution-wide overview: headline figures, trends, rankings, books."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.config import EXPLORER_WORK_PREFIX, WORK_ID_PREFIX
from citespark.functions.columns import clean_text, half_up_ratio, is_blank, trimmed
from citespark.functions.ranking import count_top_n, top_n, top_n_per_group

ARTICLE_TYPES = ("article", "review", "book-chapter")


def pct(num: Column | str, den: Column | str) -> Column:
    """A percentage to one decimal, rounded half-up; 0 when the denominator is 0."""
    return F.coalesce(half_up_ratio(num, den, 1, scale=100), F.lit(0.0))


def mean1(num: Column | str, den: Column | str) -> Column:
    """A mean to one decimal, rounded half-up; 0 when there is nothing to average."""
    return F.coalesce(half_up_ratio(num, den, 1), F.lit(0.0))


def overview_stats(works: DataFrame) -> DataFrame:
    """Works, open works and share, citations received and their mean, distinct journals."""
    agg = works.agg(
        F.count(F.lit(1)).alias("total_works"),
        F.count_if(F.coalesce(F.col("is_oa"), F.lit(False))).alias("oa_works"),
        F.coalesce(F.sum("cited_by_count"), F.lit(0)).cast("long").alias("total_citations_received"),
        F.count_distinct("issn_l").alias("distinct_journals_published_in"),
    )
    return agg.select(
        "total_works",
        "oa_works",
        pct("oa_works", "total_works").alias("oa_pct"),
        "total_citations_received",
        mean1("total_citations_received", "total_works").alias("avg_citations_per_work"),
        "distinct_journals_published_in",
    )


def publication_trends(works: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Works per publication year; unknown years are left out."""
    return (
        works.where(F.col("publication_year").isNotNull())
        .groupBy(*group, F.col("publication_year").alias("year"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def oa_status(raw_status: Column | str = "raw_oa_status") -> Column:
    """Batch reading of a work's status: the status as given, NULL meaning closed."""
    return F.coalesce(F.col(raw_status) if isinstance(raw_status, str) else raw_status, F.lit("closed"))


def oa_breakdown(works: DataFrame, n: int = 10) -> DataFrame:
    """Works per open-access status, the ``n`` most common."""
    ranked = count_top_n(works.select(oa_status().alias("status")), "status", n)
    return ranked.select("rank", F.col("name").alias("status"), "count")


def funder_mentions(works: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    return works.select(*group, F.explode("funder_names").alias("name"))


def top_funders(works: DataFrame, n: int = 15) -> DataFrame:
    """Funders named most often; a funder named twice in one work counts twice."""
    return count_top_n(funder_mentions(works), "name", n)


def clean_publisher_aliases(aliases: DataFrame) -> DataFrame:
    """One target per trimmed alias, the smallest when several; blank rows dropped."""
    cleaned = aliases.select(
        clean_text("source_publisher").alias("source_publisher"),
        clean_text("canonical_publisher").alias("canonical_publisher"),
    ).where(F.col("source_publisher").isNotNull() & F.col("canonical_publisher").isNotNull())
    return cleaned.groupBy("source_publisher").agg(F.min("canonical_publisher").alias("canonical_publisher"))


def canonical_publisher(df: DataFrame, aliases: DataFrame, col: str = "publisher") -> DataFrame:
    """Replace ``col`` by its trimmed value mapped one hop through the alias list."""
    a = clean_publisher_aliases(aliases).withColumnRenamed("source_publisher", "_alias")
    out = df.withColumn(col, trimmed(col)).join(a, F.col(col) == F.col("_alias"), "left")
    return out.withColumn(col, F.coalesce(F.col("canonical_publisher"), F.col(col))).drop("_alias", "canonical_publisher")


def top_publishers(merged: DataFrame, aliases: DataFrame, n: int = 15) -> DataFrame:
    """Publishers carrying the most home works, over the per-ISSN summary, aliases merged."""
    rows = canonical_publisher(merged.select("publisher", "works_total"), aliases).where(F.col("publisher").isNotNull())
    summed = rows.groupBy(F.col("publisher").alias("name")).agg(F.sum("works_total").cast("long").alias("count"))
    return top_n(summed, [F.col("count").desc(), F.col("name").asc()], n).select(
        F.col("rank").cast("int"), "name", "count"
    )


def top_subjects(by_title: DataFrame, n: int = 15) -> DataFrame:
    """Subject domains, fields and subfields whose journals carry the most home works."""
    long = by_title.select("works_total", "subject_domain", "subject_field", "subject_subfield").unpivot(
        ["works_total"], ["subject_domain", "subject_field", "subject_subfield"], "level", "name"
    )
    long = long.withColumn("level", F.regexp_replace("level", "^subject_", "")).where(~is_blank("name"))
    summed = long.groupBy("level", "name").agg(F.sum("works_total").cast("long").alias("count"))
    ranked = top_n_per_group(summed, ["level"], [F.col("count").desc(), F.col("name").asc()], n)
    return ranked.select("level", F.col("rank").cast("int"), "name", "count")


def display_title(raw_title: str = "raw_title") -> Column:
    return F.when(is_blank(raw_title), F.lit("Untitled")).otherwise(F.col(raw_title))


def explorer_url(work_id: str = "work_id") -> Column:
    return F.replace(F.col(work_id), F.lit(WORK_ID_PREFIX), F.lit(EXPLORER_WORK_PREFIX))


def most_cited_order() -> list[Column]:
    return [F.col("cited_by_count").desc(), F.col("work_id").asc()]


def top_cited_works(works: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` works with most citations received, linked to the explorer."""
    rows = works.where(F.col("cited_by_count").isNotNull())
    return top_n(rows, most_cited_order(), n).select(
        F.col("rank").cast("int"),
        display_title().alias("title"),
        F.col("publication_year").alias("year"),
        F.coalesce(F.col("is_oa"), F.lit(False)).alias("is_oa"),
        F.col("cited_by_count").alias("citations"),
        explorer_url().alias("url"),
    )


def excluded_venues(excluded: DataFrame) -> DataFrame:
    return excluded.select(clean_text("source_name").alias("_venue")).where(F.col("_venue").isNotNull()).distinct()


def with_work_class(works: DataFrame, excluded: DataFrame) -> DataFrame:
    """Adds ``work_class``: Article, Book (not hosted by an excluded venue) or Other.

    ``works`` needs ``raw_type`` and ``raw_source_name``.  The excluded-venue
    list is a small hand-kept file; Catalyst broadcasts it when its size allows.
    """
    venue = trimmed("raw_source_name")
    flagged = works.withColumn("_v", venue).join(
        excluded_venues(excluded).withColumn("_excluded", F.lit(True)),
        F.col("_v") == F.col("_venue"),
        "left",
    )
    t = F.col("raw_type")
    cls = (
        F.when(t.isin(*ARTICLE_TYPES), F.lit("Article"))
        .when((t == "book") & F.col("_excluded").isNull(), F.lit("Book"))
        .otherwise(F.lit("Other"))
    )
    return flagged.withColumn("work_class", cls).drop("_v", "_venue", "_excluded")


def work_class(works: DataFrame, excluded: DataFrame) -> DataFrame:
    return with_work_class(works, excluded).select("work_id", "work_class")


def books(works_classed: DataFrame) -> DataFrame:
    return works_classed.where(F.col("work_class") == "Book")


def books_summary(works_classed: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Number of books, open books and the open share."""
    agg = books(works_classed).groupBy(*group).agg(
        F.count(F.lit(1)).alias("books"),
        F.count_if(F.coalesce(F.col("is_oa"), F.lit(False))).alias("oa_books"),
    )
    return agg.select(*group, "books", "oa_books", pct("oa_books", "books").alias("oa_pct"))


def top_book_series(works_classed: DataFrame, n: int = 15, group: tuple[str, ...] = ()) -> DataFrame:
    """Venues or series carrying the most books."""
    rows = books(works_classed).select(*group, trimmed("raw_source_name").alias("series"))
    return count_top_n(rows, "series", n, group)


def top_cited_books(works_classed: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most-cited books with their series."""
    rows = books(works_classed).where(F.col("cited_by_count").isNotNull())
    return top_n(rows, most_cited_order(), n).select(
        F.col("rank").cast("int"),
        display_title().alias("title"),
        F.col("publication_year").alias("year"),
        F.coalesce(F.col("is_oa"), F.lit(False)).alias("is_oa"),
        F.col("cited_by_count").alias("citations"),
        trimmed("raw_source_name").alias("series"),
    )


def other_types(works_classed: DataFrame) -> DataFrame:
    """Works that are neither articles nor counted books, per type as given."""
    return (
        works_classed.where(F.col("work_class") == "Other")
        .groupBy(F.col("raw_type").alias("type"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def other_types_and_total(works_classed: DataFrame) -> DataFrame:
    """``other_types`` with their total, from one pass: ``is_total`` marks its row."""
    others = works_classed.where(F.col("work_class") == "Other").rollup(F.col("raw_type").alias("type"))
    return others.agg(F.count(F.lit(1)).alias("count"), (F.grouping_id() == 1).alias("is_total"))


def top_work_fields(works: DataFrame, n: int = 15) -> DataFrame:
    """Research fields most common among works, by each work's own primary topic."""
    return count_top_n(works, "topic_field", n)


def apc_total(works: DataFrame) -> DataFrame:
    """List-price publication charges in US dollars over every work, open or closed."""
    return works.agg(
        F.coalesce(F.sum(F.coalesce(F.col("apc_usd"), F.lit(0.0))), F.lit(0.0)).alias("apc_total_usd"),
        F.count("apc_usd").alias("works_with_apc"),
    )


def fiscal_year_bounds(fiscal_year: int, start_month: int = 7) -> tuple[date, date]:
    """First and last day of a fiscal year that starts on the 1st of ``start_month`` of the previous year."""
    start = date(fiscal_year - 1, start_month, 1)
    end = date(fiscal_year, start_month, 1).fromordinal(date(fiscal_year, start_month, 1).toordinal() - 1)
    return start, end


def fiscal_year_report(works: DataFrame, fiscal_year: int, start_month: int = 7) -> DataFrame:
    """Works published within one fiscal year, both ends inclusive."""
    start, end = fiscal_year_bounds(fiscal_year, start_month)
    rows = works.where(F.col("publication_date").between(F.lit(start), F.lit(end)))
    return rows.select(
        "work_id",
        F.col("raw_title").alias("title"),
        "publication_date",
        F.col("raw_type").alias("type"),
        F.col("raw_source_name").alias("source_name"),
        "issn_l",
        "is_oa",
    )


def apc_by_publisher(works: DataFrame, publishers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Works and list-price publication charges per publisher (aliases merged) and year.

    ``publishers`` has one ``publisher`` per ``issn_l``; works without one form a
    group of their own.  Works are summed per journal before its publisher is looked up.
    """
    known = canonical_publisher(publishers.select("issn_l", "publisher"), aliases)
    per_issn = works.groupBy("issn_l", "publication_year").agg(
        F.count(F.lit(1)).alias("works_total"),
        F.count("apc_usd").alias("works_with_apc"),
        F.sum(F.coalesce("apc_usd", F.lit(0.0))).alias("apc_total_usd"),
    )
    sums = [F.sum(c).alias(c) for c in ("works_total", "works_with_apc", "apc_total_usd")]
    return per_issn.join(known, "issn_l", "left").groupBy("publisher", "publication_year").agg(*sums)
