"""Interactive selection and its labels on small made-up works."""

import datetime as dt

import pytest

from citespark.operators import live as L
from citespark.operators.ingest import institution_rors


def works(spark, rows):
    schema = (
        "work_id string, publication_date date, is_oa boolean, raw_oa_status string, cited_by_count long, "
        "authorships array<struct<institutions:array<struct<id:string, ror:string>>>>, "
        "raw_source_name string, source_id string, source_issns array<string>, "
        "concepts array<struct<display_name:string, level:int>>, "
        "funders array<struct<id:string, display_name:string, name:string>>"
    )
    return spark.createDataFrame(rows, schema).withColumn("institution_rors", institution_rors())


HOME = [([("I1", "r-home")],)]


def test_empty_selection_is_rejected(spark):
    df = works(spark, [])
    with pytest.raises(ValueError):
        L.live_filter_works(df, [], 2015, 2024)


def test_selection_bounds_are_inclusive(spark):
    rows = [
        ("a", dt.date(2015, 1, 1), None, None, 1, HOME, None, None, None, None, None),
        ("b", dt.date(2024, 12, 31), None, None, 1, HOME, None, None, None, None, None),
        ("c", dt.date(2025, 1, 1), None, None, 1, HOME, None, None, None, None, None),
        ("d", None, None, None, 1, HOME, None, None, None, None, None),
        ("e", dt.date(2020, 5, 5), None, None, 1, [([("I9", "r-other")],)], None, None, None, None, None),
        ("f", dt.date(2020, 5, 5), None, None, 1, [(None,), ([("I9", None), ("I1", "r-home")],)], None, None, None, None, None),
        ("g", dt.date(2020, 5, 5), None, None, 1, None, None, None, None, None, None),
    ]
    got = sorted(r["work_id"] for r in L.live_filter_works(works(spark, rows), ["r-home"], 2015, 2024).collect())
    assert got == ["a", "b", "f"]


def test_selection_reads_no_author_names_or_affiliations(spark):
    from citespark.plans import jobs
    from data_paths import sf_dir

    plan = jobs.live_filter_works(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ror" in plan and "raw_affiliation_strings" not in plan


def test_venue_label_fallbacks(spark):
    day = dt.date(2020, 1, 1)
    long_name = "Concept with a rather long display name"
    rows = [
        ("1", day, None, None, 0, HOME, "Named", "https://x/S1", ["1111-1111"], None, None),
        ("2", day, None, None, 0, HOME, "", "https://x/S2345678901234567890123456789", None, None, None),
        ("3", day, None, None, 0, HOME, None, None, ["2222-2222"], None, None),
        ("4", day, None, None, 0, HOME, None, None, [], [(long_name, 0)], None),
        ("5", day, None, None, 0, HOME, None, None, None, None, None),
    ]
    got = {r["work_id"]: r["v"] for r in works(spark, rows).select("work_id", L.venue_label().alias("v")).collect()}
    assert got == {
        "1": "Named",
        "2": "S234567890123456789012345",
        "3": "ISSN:2222-2222",
        "4": "Topic:" + long_name[:20],
        "5": "Unknown Journal",
    }


def test_open_without_status_is_green_and_funder_labels(spark):
    day = dt.date(2020, 1, 1)
    funders = [("https://x/F9", " ", None), (None, None, None), ("https://x/F1", "Display", "Name")]
    rows = [
        ("1", day, True, None, 0, HOME, None, None, None, None, funders),
        ("2", day, None, "gold", 0, HOME, None, None, None, None, None),
        ("3", day, True, "gold", 0, HOME, None, None, None, None, None),
    ]
    df = works(spark, rows)
    assert sorted(tuple(r) for r in L.live_oa_breakdown(df).collect()) == [("closed", 1), ("gold", 1), ("green", 1)]
    names = sorted(r["name"] for r in L.live_top_funders(df).collect())
    assert names == ["F9", "Name", "Unknown Funder"]
