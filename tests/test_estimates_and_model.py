"""Sketch estimates against exact counts, and the learned classifier on held-out examples."""

import math

from pyspark.sql import functions as F

from citespark.operators import estimates as E
from citespark.operators.classifier import fit_department_model, predict_units
from citespark.plans import jobs
from citespark.plans.catalog import Catalog
from data_paths import sf_dir


def test_distinct_estimate_within_five_percent(spark):
    edges = Catalog(spark, sf_dir("sf0.01")).edges
    est = jobs.approx_distinct_cited_works(spark, sf_dir("sf0.01"))
    exact = (
        edges.where(F.col("resolved") & F.col("cited_issn_l").isNotNull())
        .groupBy(F.col("cited_issn_l").alias("issn_l"))
        .agg(F.count_distinct("cited_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = est.join(exact, "issn_l", "full").collect()
    assert rows
    for r in rows:
        assert r["edges"] == r["n"]
        assert abs(r["distinct_cited"] - r["exact"]) <= 0.05 * r["exact"]


def test_sketch_estimate_is_close_on_large_groups(spark):
    est = {r["issn_l"]: r for r in E.approx_distinct_cited_works(Catalog(spark, sf_dir("sf0.01")).edges).collect()}
    exact = {r["issn_l"]: r for r in jobs.approx_distinct_cited_works(spark, sf_dir("sf0.01")).collect()}
    big = [k for k, r in exact.items() if r["distinct_cited"] >= 100]
    assert big
    for k in big:
        assert abs(est[k]["distinct_cited"] - exact[k]["distinct_cited"]) <= 0.05 * exact[k]["distinct_cited"]


def test_quantiles_within_one_percent_of_rank(spark):
    works = Catalog(spark, sf_dir("sf0.01")).works("work_id", "issn_l", "cited_by_count")
    est = {r["issn_l"]: r for r in E.approx_citation_quantiles(works).collect()}
    values = {}
    for r in works.where(F.col("issn_l").isNotNull() & F.col("cited_by_count").isNotNull()).collect():
        values.setdefault(r["issn_l"], []).append(r["cited_by_count"])
    for issn, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[issn]["works"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "median"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = {vals[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert est[issn][col] in allowed


def test_classifier_recovers_held_out_departments(spark):
    a = jobs.Attribution(Catalog(spark, sf_dir("sf0.01")))
    from citespark.operators.classifier import training_examples

    examples = training_examples(a.c.home_authorships, a.classification)
    train, held_out = examples.randomSplit([0.8, 0.2], seed=7)
    model = fit_department_model(train)
    scored = predict_units(model, held_out.drop("label")).join(held_out.select("work_id", "authorship_index", "label"), ["work_id", "authorship_index"])
    total = scored.count()
    right = scored.where(F.col("predicted_unit") == F.col("label")).count()
    assert total > 50
    assert right / total >= 0.8


def test_suggestions_cover_only_authorships_needing_review(spark):
    data = sf_dir("sf0.01")
    a = jobs.Attribution(Catalog(spark, data))
    review = a.classification.where(F.col("method") == "needs_review").select("work_id", "authorship_index")
    out = jobs.learned_department_classifier(spark, data)
    assert out.count() > 0
    assert out.join(review, ["work_id", "authorship_index"], "left_anti").count() == 0
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1) | F.col("predicted_unit").isNull()).count() == 0
