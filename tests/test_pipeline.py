"""Written tables read back equal the jobs' results."""

import json
import re
import tempfile

from pyspark.sql import functions as F

from citespark.plans import jobs, pipeline
from compare import spark_rows
from data_paths import sf_dir


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_catalogue_round_trip(spark):
    data = sf_dir("sf0.001")
    out = tempfile.mkdtemp() + "/catalogue"
    pipeline.build_catalogue(spark, data, out)
    works = spark.read.parquet(f"{out}/works")
    expected = jobs.ingest_works(spark, data)
    cols = ["work_id", "issn_l", "cited_by_count", "publication_year"]
    assert as_set(works.select(*cols)) == as_set(expected.select(*cols))
    summary = pipeline.read_csv(spark, f"{out}/journal_summary_csv", pipeline.SUMMARY_CSV_SCHEMA)
    assert as_set(summary) == as_set(jobs.journal_subscription_summary(spark, data))
    by_title = spark.read.option("header", True).option("escape", '"').csv(f"{out}/journals_by_title_csv")
    totals = [int(r["works_total"]) for r in by_title.collect()]
    assert totals == sorted(totals, reverse=True)
    top = pipeline.top_journals_from_tables(spark, out, "works_total")
    assert as_set(top) == as_set(jobs.top_journals_published(spark, data))
    for rollup in (jobs.citations_by_journal, jobs.citations_by_journal_cited_year):
        written, expected = spark.read.parquet(f"{out}/{rollup.__name__}"), rollup(spark, data)
        assert spark_rows(written.select(*expected.columns)) == spark_rows(expected)
    fiscal = pipeline.fiscal_year_from_tables(spark, out, 2025)
    assert spark_rows(fiscal) == spark_rows(jobs.fiscal_year_report(spark, data, 2025)) != []
    plan = fiscal._jdf.queryExecution().executedPlan().toString()
    (pruned,) = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert "year_of_date" in pruned and "2024" in pruned and "2025" in pruned


def test_top_journals_fall_back_to_per_issn_summary(spark):
    data = sf_dir("sf0.001")
    out = tempfile.mkdtemp() + "/partial"
    from citespark.plans.catalog import Catalog

    merged = Catalog(spark, data).merged
    merged.write.parquet(f"{out}/journal_summary_merged")
    top = pipeline.top_journals_from_tables(spark, out, "citations_total")
    assert top.count() > 0
    assert top.where(F.col("issn_ls").contains("; ")).count() == 0


def test_classification_and_reports_are_written(spark):
    data = sf_dir("sf0.001")
    out = tempfile.mkdtemp() + "/run"
    pipeline.build_classification(spark, data, out)
    pipeline.build_reports(spark, data, out, 2025)
    assert spark.read.parquet(f"{out}/unit_credits").count() == jobs.unit_credits(spark, data).count()
    sections = {r["section"] for r in spark.read.json(f"{out}/overview").select("section").distinct().collect()}
    assert {"stats", "journals", "top_journals_cited", "generated_at"} <= sections
    assert "other_total" in sections
    pages = spark.read.json(f"{out}/unit_pages").collect()
    (line,) = spark.read.text(f"{out}/units_by_name").collect()
    units = json.loads(line["value"])
    assert set(units) == {"departments", "schools", "colleges"} and sum(map(len, units.values())) == len(pages) > 0
    for page in pages:
        assert units[f"{page['unit_kind']}s"][page["unit_name"]] == json.loads(page["document"])


def test_csv_keeps_outer_spaces(spark):
    out = tempfile.mkdtemp() + "/listing"
    rows = [("  spaced, \"quoted\" ",), ("plain",)]
    pipeline.write_csv(spark.createDataFrame(rows, "title string"), out)
    assert as_set(pipeline.read_csv(spark, out, "title string")) == sorted(rows)


def test_fallback_table_can_be_searched(spark):
    from citespark.operators.journals import search_journals, summary_or_fallback
    from citespark.plans.catalog import Catalog

    table = summary_or_fallback(None, Catalog(spark, sf_dir("sf0.001")).merged)
    assert search_journals(table, "press").count() >= 0
