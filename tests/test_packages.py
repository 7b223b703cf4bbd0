"""Usage of publisher packages at three levels."""

from collections import Counter

import pytest

from citespark.operators.packages import closed_citations, publisher_package_usage
from citespark.plans import jobs
from compare import spark_rows
from data_paths import sf_dir


def test_levels_of_a_small_table(spark):
    merged = spark.createDataFrame(
        [("1", "One", "Old House ", 5, 9), ("2", "Two", "House", 1, 0), ("3", None, None, 2, 4), ("4", "Four", " ", 0, 1)],
        "issn_l string, source_name string, publisher string, works_total long, citations_total long",
    )
    aliases = spark.createDataFrame([("Old House", "House")], "source_publisher string, canonical_publisher string")
    cited = spark.createDataFrame(
        [("a", "1", True), ("b", "1", None), ("c", "3", False), ("d", None, False)], "cited_id string, issn_l string, is_oa boolean"
    )
    citing = spark.createDataFrame([("a", 6), ("b", 3), ("c", 4), ("d", 8), ("gone", 7)], "cited_id string, citing_works long")
    found = publisher_package_usage(merged, aliases, closed_citations(citing, cited))
    assert spark_rows(found) == sorted([
        ("journal", "House", "1", "One", 1, 5, 9, 3), ("journal", "House", "2", "Two", 1, 1, 0, 0),
        ("journal", None, "3", None, 1, 2, 4, 4), ("journal", None, "4", "Four", 1, 0, 1, 0),
        ("publisher", "House", None, None, 2, 6, 9, 3), ("publisher", None, None, None, 2, 2, 5, 4), ("all", None, None, None, 4, 8, 14, 7),
    ], key=lambda r: tuple((x is None, str(x)) for x in r))
    assert publisher_package_usage(merged.limit(0), aliases, closed_citations(citing, cited)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_level_has_the_same_sums(spark, folder):
    rows = jobs.publisher_package_usage(spark, sf_dir(folder)).collect()
    sums = {level: Counter() for level in ("journal", "publisher", "all")}
    for r in rows:
        sums[r["level"]].update({c: r[c] for c in ("journals", "works_total", "citations_total", "citations_closed")})
    assert sums["journal"] == sums["publisher"] == sums["all"]
    summary = jobs.journal_subscription_summary(spark, sf_dir(folder)).collect()
    assert sums["all"]["citations_total"] == sum(r["citations_total"] for r in summary) >= sums["all"]["citations_closed"] > 0
