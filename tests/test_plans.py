"""Plan properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from citespark.plans import jobs
from data_paths import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["consolidate_by_title", "overview_stats", "resolve_citations", "top_venues", "journal_browse_table", "unit_stats"],
)
def test_no_python_evaluation(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_nested_fields(spark):
    plan = plan_of(jobs.overview_stats(spark, sf_dir("sf0.001")))
    assert "authorships" not in plan and "concepts" not in plan
    assert "primary_location:struct<source:struct<issn_l:string>>" in plan


def test_heavily_cited_id_is_split(spark):
    from citespark.operators.citations import resolve_citations
    from citespark.session import materialize

    works = spark.range(0, 40_000, numPartitions=8).select(
        F.col("id").cast("string").alias("work_id"), F.lit(2020).alias("publication_year"), F.lit(True).alias("is_oa"),
        F.array(F.lit("hot"), F.col("id").cast("string")).alias("referenced_works"),
    )
    cited = spark.range(40_000).select(F.col("id").cast("string").alias("cited_id"), F.lit("j").alias("issn_l"), F.lit(2000).alias("publication_year"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        edges = resolve_citations(materialize(works, "works"), materialize(cited, "cited"))
        assert len(edges.collect()) == 80_000
        assert "skew=true" in plan_of(edges)
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_journal_tables_read_landed_works_once(spark):
    plan = plan_of(jobs.consolidate_by_title(spark, sf_dir("sf0.001")))
    assert "sf0.001/works.parquet" not in plan and "sf0.001/cited_works.parquet" not in plan


def test_ranked_windows_are_bounded(spark):
    plan = plan_of(jobs.top_funders(spark, sf_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
