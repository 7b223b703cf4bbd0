"""Unit reports read credits that an earlier run wrote, until the data change."""

import datetime as dt
import shutil
import tempfile

from citespark.plans import jobs, pipeline
from compare import spark_rows
from data_paths import sf_dir

REFRESH = dt.datetime(2026, 9, 18, tzinfo=dt.timezone.utc)


def reads_affiliations(df):
    return "raw_affiliation_strings" in df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_the_credits_of_an_earlier_run(spark):
    data, out = sf_dir("sf0.001"), tempfile.mkdtemp() + "/classification"
    pipeline.build_classification(spark, data, out)
    for report in (jobs.unit_stats, jobs.unit_trends, jobs.unit_top_funders, jobs.book_funnel, jobs.journal_usage_by_unit):
        assert spark_rows(report(spark, data, tables=out)) == spark_rows(report(spark, data)), report.__name__
    spark.read.parquet(f"{out}/unit_credits").where("unit_kind = 'college'").write.parquet(f"{out}-colleges/unit_credits")
    only = jobs.unit_trends(spark, data, tables=f"{out}-colleges")
    assert {r["unit_kind"] for r in only.collect()} == {"college"}
    assert not reads_affiliations(only)


LOOKUPS = ("unit_lookup.parquet", "school_patterns.parquet", "school_rollups.parquet", "author_overrides.parquet")
