"""Batch runs that write the curated tables and reports a library team keeps.

Every writer writes into a new folder and refuses an existing one: a rerun
takes a new output folder, so a failed run never leaves a half-replaced
table behind and nothing is deleted.

* ``build_catalogue``: the current works table (partitioned by publication
  year, so year-bounded reports prune partitions), the home authorships beside
  it, the cited-works table, the journal metadata parts, works per journal and
  year, the citation matrix and its rollups, the journal summary (header CSV),
  the merged summary and the title-consolidated table (header CSV, ordered by
  works then citations).
* ``build_classification``: the work classification table, the review
  worklist (header CSV for hand editing), the multi-department author list
  and the unit credit table every unit report reads.
* ``build_reports``: the overview bundle, the unit-page bundle (a line per unit, and
  one object keyed by kind and name that the unit page looks units up in) and
  the fiscal-year listing (header CSV).

Fetched result pages are taken in by ``ingest_result_pages`` (works) and
``continue_journal_lookup`` (journal records, run after run into one table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.config import ReportWindow
from citespark.operators import citations as C
from citespark.operators import journals as J
from citespark.operators import overview as O
from citespark.operators.journals import METADATA
from citespark.operators.affiliations import authors_with_multiple_departments, review_worklist
from citespark.operators.ingest import INGESTED_WORK_COLUMNS, PAGE_WORKS, flatten_journal_metadata, ingest_page_works
from citespark.plans import bundles
from citespark.plans.catalog import Catalog
from citespark.plans.jobs import UnitReports
from citespark.functions.columns import trimmed
from citespark.session import materialize, path_exists
from citespark.sources.result_pages import read_result_pages
from citespark.sources.schemas import JOURNAL_SOURCES

SUMMARY_CSV_SCHEMA = (
    "issn_l string, source_name string, works_total long, works_oa long, works_non_oa long, "
    "citations_total long, citations_oa long, citations_non_oa long"
)


LISTED_COLUMNS = ["work_id", "raw_title", "publication_date", "raw_type", "raw_source_name", "issn_l", "is_oa"]


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """A header CSV with doubled-quote escaping, so titles with quotes, commas and outer spaces survive."""
    spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(header=True, escape='"', **spaces).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def build_catalogue(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    c = Catalog(spark, data_dir)
    out = out_dir.rstrip("/")
    write_table(c.works(*INGESTED_WORK_COLUMNS), f"{out}/works", partition_by="publication_year")
    listed = c.works(*LISTED_COLUMNS).withColumn("year_of_date", F.year("publication_date"))
    write_table(listed, f"{out}/works_by_date", partition_by="year_of_date")
    write_table(c.home_authorships, f"{out}/home_authorships")
    write_table(c.cited, f"{out}/cited_works")
    write_table(c.metadata, f"{out}/journal_metadata")
    write_table(c.by_journal_year, f"{out}/works_by_journal_year")
    write_table(c.matrix, f"{out}/citations_by_journal_year")
    matrix = spark.read.parquet(f"{out}/citations_by_journal_year")
    rollups = materialize(C.citation_rollups(matrix), "citation_rollups")
    write_table(rollups.where(~F.col("all_years")).drop("all_years"), f"{out}/citations_by_journal_cited_year")
    write_table(rollups.where("all_years").drop("all_years", "cited_year"), f"{out}/citations_by_journal")
    write_csv(c.summary, f"{out}/journal_summary_csv")
    merged = J.merge_journal_metadata(read_csv(spark, f"{out}/journal_summary_csv", SUMMARY_CSV_SCHEMA), c.metadata)
    write_table(merged, f"{out}/journal_summary_merged")
    c.merged = spark.read.parquet(f"{out}/journal_summary_merged")
    write_csv(J.order_summary(c.by_title), f"{out}/journals_by_title_csv")


def build_classification(spark: SparkSession, data_dir: str, out_dir: str, window: ReportWindow = ReportWindow()) -> None:
    u = UnitReports(spark, data_dir, window)
    out = out_dir.rstrip("/")
    years = u.c.works("work_id", "publication_year")
    write_table(u.a.classification, f"{out}/work_classification")
    write_csv(review_worklist(u.a.classification, years), f"{out}/review_worklist_csv")
    multi = authors_with_multiple_departments(u.a.classified, years)
    write_table(multi, f"{out}/multi_department_authors")
    write_table(u.credits, f"{out}/unit_credits")


def fiscal_year_from_tables(spark: SparkSession, catalogue: str, fiscal_year: int) -> DataFrame:
    """The fiscal-year list from the folder that ``build_catalogue`` wrote; reads only the two calendar years it spans."""
    works = spark.read.parquet(f"{catalogue.rstrip('/')}/works_by_date")
    first, last = O.fiscal_year_bounds(fiscal_year)
    return O.fiscal_year_report(works.where(F.col("year_of_date").between(first.year, last.year)), fiscal_year)


def build_reports(
    spark: SparkSession, data_dir: str, out_dir: str, fiscal_year: int, tables: str | None = None, catalogue: str | None = None
) -> None:
    """``tables`` is the folder that ``build_classification`` wrote, to report its credits, and
    ``catalogue`` that of ``build_catalogue``, to list its works."""
    out = out_dir.rstrip("/")
    bundles.write_bundle(bundles.overview_bundle(spark, data_dir), f"{out}/overview")
    pages = bundles.department_pages_bundle(spark, data_dir, tables=tables)
    pages.write.mode("errorifexists").partitionBy("unit_kind").json(f"{out}/unit_pages")
    written = spark.read.json(f"{out}/unit_pages", schema="unit_kind string, unit_name string, document string")
    bundles.units_by_name(written).write.mode("errorifexists").text(f"{out}/units_by_name")
    if catalogue:
        listed = fiscal_year_from_tables(spark, catalogue, fiscal_year)
    else:
        listed = O.fiscal_year_report(Catalog(spark, data_dir).works(*LISTED_COLUMNS), fiscal_year)
    write_csv(listed.orderBy("publication_date", "work_id"), f"{out}/fiscal_year_{fiscal_year}_csv")


def top_journals_from_tables(spark: SparkSession, out_dir: str, metric: str, n: int = 15) -> DataFrame:
    """Top journals from written tables: the consolidated CSV, or the per-ISSN summary when it was not built."""
    out = out_dir.rstrip("/")
    by_title = None
    if path_exists(spark, f"{out}/journals_by_title_csv"):
        by_title = read_csv(
            spark,
            f"{out}/journals_by_title_csv",
            "source_name string, issn_ls string, publishers string, source_type string, subject_domain string, "
            "subject_field string, subject_subfield string, n_issns_merged long, works_total long, works_oa long, "
            "works_non_oa long, citations_total long, citations_oa long, citations_non_oa long, "
            "works_to_citations_ratio double",
        )
    by_issn = spark.read.parquet(f"{out}/journal_summary_merged")
    return J.top_journals(J.summary_or_fallback(by_title, by_issn), metric, n)


def ingest_result_pages(spark: SparkSession, pages: str, damaged: str) -> DataFrame:
    """The works table of fetched result pages; damaged records go to the new table ``damaged`` as they came."""
    records, broken = read_result_pages(spark, pages, spark.createDataFrame([], PAGE_WORKS).schema)
    write_table(broken, damaged)
    return ingest_page_works(records)


def continue_journal_lookup(spark: SparkSession, pages: str, table: str, wanted: DataFrame) -> DataFrame:
    """Take from newly landed source pages the records of ``wanted`` journals (issn_l) that no earlier run answered.

    They are flattened and appended to the Parquet folder ``table`` as its next ``run``; the whole
    table is returned.  Records of journals that nobody asked for or that are already answered are
    ignored, even newer ones, so a further run over the same pages changes nothing.
    """
    asked = wanted.select(trimmed("issn_l").alias("issn_l")).where(F.col("issn_l").isNotNull()).distinct()
    run = 1
    if path_exists(spark, table):
        answered = spark.read.parquet(table)
        run += answered.agg(F.max("run")).first()[0] or 0
        asked = asked.join(answered.select("issn_l"), "issn_l", "left_anti")
    records, _ = read_result_pages(spark, pages, JOURNAL_SOURCES)
    accepted = records.withColumn("issn_l", trimmed("issn_l")).join(asked, "issn_l", "left_semi")
    rows = flatten_journal_metadata(accepted, ("issn_l", "source_id")).select("issn_l", "source_id", *METADATA, F.lit(run).alias("run"))
    rows.write.mode("append").parquet(table)
    return spark.read.parquet(table)
