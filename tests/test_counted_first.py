"""Reports that look journals up count each journal's works before, so a huge journal is one row in the join."""

import re

from citespark.operators.maintenance import pending_source_issns
from citespark.operators.overview import apc_by_publisher
from citespark.operators.units import unit_top_publishers

BIG = 500  # works of the journal that holds most of them


def counts_below_last_join(df) -> bool:
    """Whether works are counted on the way into the last join of the plan, not after it."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    above, below = re.split(r"\w+Join", plan, maxsplit=1)
    return "partial_count(1)" in below and "partial_count(1)" not in above


def tables(spark):
    works = [(f"w{i}", "1111-1111", 2020, 10.0) for i in range(BIG)] + [("x", "2222-2222", 2020, None), ("y", None, 2021, 5.0)]
    aliases = spark.createDataFrame([("Old House", "House")], "source_publisher string, canonical_publisher string")
    journals = spark.createDataFrame([("1111-1111", "Old House"), ("2222-2222", "House")], "issn_l string, publisher string")
    return spark.createDataFrame(works, "work_id string, issn_l string, publication_year int, apc_usd double"), journals, aliases


def test_charges_per_publisher(spark):
    found = apc_by_publisher(*tables(spark))
    assert counts_below_last_join(found)
    assert {tuple(r) for r in found.collect()} == {("House", 2020, BIG + 1, BIG, 10.0 * BIG), (None, 2021, 1, 1, 5.0)}


def test_publishers_of_two_departments_of_one_school(spark):
    works, journals, aliases = tables(spark)
    credits = [(w, kind, unit, True) for w in ("w1", "w2") for kind, unit in (("department", "A"), ("department", "B"), ("school", "S"))]
    credits += [("x", "department", "A", True), ("w3", "department", "B", False), ("y", "school", "S", True)]
    credits = spark.createDataFrame(credits, "work_id string, unit_kind string, unit_name string, confident boolean")
    found = unit_top_publishers(credits, works, journals, aliases)
    assert counts_below_last_join(found)
    expected = {("department", "A", 1, "House", 3), ("department", "B", 1, "House", 2), ("school", "S", 1, "House", 2)}
    assert {tuple(r) for r in found.collect()} == expected


def test_journals_without_a_record(spark):
    work = "id string, primary_location struct<source: struct<issn_l: string>>"
    works = spark.createDataFrame([(f"w{i % 400}", ((" 1111-1111 ",),)) for i in range(BIG)] + [("k", (("3333-3333",),)), ("n", None)], work)
    cited = spark.createDataFrame([("c", "1111-1111"), ("d", "2222-2222"), ("e", None)], "id string, issn_l string")
    known = spark.createDataFrame([("3333-3333",)], "issn_l string")
    found = pending_source_issns(works, cited, known)
    assert {tuple(r) for r in found.collect()} == {("1111-1111", 400, 1), ("2222-2222", 0, 1)}
