"""Report documents: the overview page's bundle and one document per unit page.

Shared inputs (current works, the journal summary, the consolidated journal
table, unit credits) are written once under the checkpoint root and every
section reads them back, so a bundle costs one pass over the raw tables.
Each section is also written on its own before the sections are stacked:
many small plans run faster than one plan with every section in it, which
adaptive execution would re-optimise after each of its stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.config import ReportWindow
from citespark.operators import journals as J
from citespark.operators import maintenance as M
from citespark.operators import overview as O
from citespark.operators import units as U
from citespark.plans.catalog import Catalog
from citespark.plans.jobs import UnitReports
from citespark.session import materialize

OVERVIEW_WORK_COLUMNS = (
    "work_id", "publication_year", "is_oa", "raw_oa_status", "cited_by_count", "issn_l", "funder_names",
    "raw_title", "raw_type", "raw_source_name",
)


def section(df: DataFrame, name: str, position: str | None = None) -> DataFrame:
    """Rows of one section as ``(section, position, body)``, body being the row as JSON (NULLs kept)."""
    pos = F.col(position).cast("int") if position else F.lit(0)
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(F.lit(name).alias("section"), pos.alias("position"), body.alias("body"))


def overview_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview page's document as JSON lines: one line per section row.

    Bounded sections (figures, trends, top-k lists, book summary, other
    types, retrieval dates, build time) and the journal table, whose lines
    stay distributed instead of being nested into one value.
    """
    c = Catalog(spark, data_dir)
    works = materialize(c.works(*OVERVIEW_WORK_COLUMNS), "overview_works")
    c.merged = materialize(c.merged, "journal_summary")
    by_title = materialize(c.by_title, "journals_by_title")
    classed = O.with_work_class(works, c.raw("excluded_book_sources"))
    freshness = M.data_freshness({n: c.raw(n) for n in ("works", "cited_works", "journal_sources")})
    built = spark.range(1).select(F.current_timestamp().alias("generated_at"))
    other = materialize(O.other_types_and_total(classed), "other_types")
    parts = [
        section(built, "generated_at"),
        section(freshness, "retrieved_at"),
        section(O.overview_stats(works), "stats"),
        section(O.publication_trends(works), "publication_trends", "year"),
        section(O.oa_breakdown(works), "oa_breakdown", "rank"),
        section(O.top_funders(works), "top_funders", "rank"),
        section(O.top_publishers(c.merged, c.raw("publisher_aliases")), "top_publishers", "rank"),
        section(O.top_subjects(by_title), "top_subjects", "rank"),
        section(J.top_journals(by_title, "works_total"), "top_journals_published", "rank"),
        section(J.top_journals(by_title, "citations_total"), "top_journals_cited", "rank"),
        section(O.top_cited_works(works), "top_cited_works", "rank"),
        section(O.books_summary(classed), "books"),
        section(O.top_book_series(classed), "top_book_series", "rank"),
        section(O.top_cited_books(classed), "top_cited_books", "rank"),
        section(other.where(~F.col("is_total")).drop("is_total"), "other_types"),
        section(other.where("is_total").select(F.col("count").alias("total")), "other_total"),
        section(J.journal_browse_table(by_title), "journals", "rank"),
    ]
    return _stack([materialize(p, "overview_section") for p in parts])


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_bundle(bundle: DataFrame, path: str) -> None:
    """Write a bundle as JSON lines, one folder per section, into a new folder."""
    bundle.write.mode("errorifexists").partitionBy("section").json(path)


def _per_unit(df: DataFrame, name: str, order: str) -> DataFrame:
    cols = [c for c in df.columns if c not in U.UNIT]
    return df.groupBy(*U.UNIT).agg(F.array_sort(F.collect_list(F.struct(order, *[c for c in cols if c != order]))).alias(name))


def department_pages_bundle(
    spark: SparkSession, data_dir: str, window: ReportWindow = ReportWindow(), tables: str | None = None
) -> DataFrame:
    """One document per department, school and college for the unit page.

    Every section is a per-unit aggregate bounded by its top-k or by the
    window's years, so nesting it into the unit's document is safe; units are
    joined on their key (one row each).
    """
    u = UnitReports(spark, data_dir, window, tables)
    c = u.c
    works = materialize(
        c.works("work_id", "publication_year", "issn_l", "raw_oa_status", "funder_names", "raw_title", "cited_by_count",
                "raw_type", "raw_source_name", "is_oa"),
        "unit_works",
    )
    c.merged = materialize(c.merged, "journal_summary")
    by_title = materialize(c.by_title, "journals_by_title")
    edges = materialize(c.edges.where(F.col("resolved") & F.col("cited_issn_l").isNotNull()), "counted_edges")
    credits = u.credits
    classed = O.with_work_class(works, c.raw("excluded_book_sources"))
    stats = materialize(U.unit_stats(credits, edges), "unit_section")
    books = materialize(U.unit_books_and_other(credits, classed), "unit_section")
    sections = [
        _per_unit(U.unit_trends(credits, works), "trends", "year"),
        _per_unit(U.unit_oa_breakdown(credits, works), "oa_breakdown", "status"),
        _per_unit(U.unit_top_journals_published(credits, works, by_title), "top_journals_published", "rank"),
        _per_unit(U.unit_top_journals_cited(credits, edges, by_title), "top_journals_cited", "rank"),
        _per_unit(U.unit_top_funders(credits, works), "top_funders", "rank"),
        _per_unit(U.unit_top_publishers(credits, works, c.merged, c.raw("publisher_aliases")), "top_publishers", "rank"),
        _per_unit(U.unit_top_cited_works(credits, works), "top_cited_works", "rank"),
        _per_unit(U.unit_top_book_series(credits, classed), "top_book_series", "rank"),
        _per_unit(U.unit_top_cited_books(credits, classed), "top_cited_books", "rank"),
    ]
    doc = stats.join(books, list(U.UNIT), "full")
    for s in sections:
        doc = doc.join(materialize(s, "unit_section"), list(U.UNIT), "left")
    doc = doc.withColumn("window_first_year", F.lit(window.first_year)).withColumn("window_last_year", F.lit(window.as_of_year))
    body = F.to_json(F.struct(*[F.col(x) for x in doc.columns]), {"ignoreNullFields": "false"})
    return doc.select(*U.UNIT, body.alias("document"))


UNIT_GROUPS = {"department": "departments", "school": "schools", "college": "colleges"}


def units_by_name(pages: DataFrame) -> DataFrame:
    """All unit documents as one JSON object, ``{"departments": {name: document, ...}, "schools": ...}``.

    The unit page looks a unit up in it by kind and name.  It has one entry of bounded size
    for each unit of the org chart, whatever the number of works.
    """
    name = F.btrim(F.to_json(F.array("unit_name")), F.lit("[]"))
    entries = pages.groupBy("unit_kind").agg(F.array_sort(F.collect_list(F.concat(name, F.lit(": "), "document"))).alias("entries"))
    found = entries.agg(F.map_from_entries(F.collect_list(F.struct("unit_kind", F.array_join("entries", ", ")))).alias("kinds"))
    groups = [F.concat(F.lit(f'"{group}": {{'), F.coalesce(F.col("kinds")[kind], F.lit("")), F.lit("}")) for kind, group in UNIT_GROUPS.items()]
    return found.select(F.concat(F.lit("{"), F.concat_ws(", ", *groups), F.lit("}")).alias("value"))
