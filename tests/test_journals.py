"""Journal consolidation, metadata merge and searching on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from citespark.operators import journals as J
from citespark.operators.ingest import flatten_journal_metadata

SUMMARY = (
    "issn_l string, source_name string, works_total long, works_oa long, works_non_oa long, "
    "citations_total long, citations_oa long, citations_non_oa long, publisher string, source_type string, "
    "subject_domain string, subject_field string, subject_subfield string, has_metadata boolean"
)


def summary(spark, rows):
    return spark.createDataFrame(rows, SUMMARY)


def test_consolidation_sums_lists_and_picks_heaviest(spark):
    rows = [
        ("5100-0002", "Acta X", 1, 1, 0, 10, 5, 5, "Pub B", "journal", "D1", "F1", None, True),
        ("5100-0001", "Acta X", 3, 1, 2, 0, 0, 0, "Pub A", "repository", "D2", None, "S2", True),
        ("5100-0003", "Acta X", 0, 0, 0, 1, 1, 0, "Pub A", None, None, "F3", None, True),
        ("5100-0004", "acta x", 2, 0, 2, 2, 0, 2, None, "journal", None, None, None, False),
        ("5100-0005", "  ", 1, 0, 1, 0, 0, 0, None, None, None, None, None, False),
    ]
    out = {r["issn_ls"]: r for r in J.consolidate_by_title(summary(spark, rows)).collect()}
    merged = out["5100-0001; 5100-0002; 5100-0003"]
    assert merged["source_name"] == "Acta X"
    assert merged["publishers"] == "Pub A; Pub B"
    assert (merged["works_total"], merged["citations_total"], merged["n_issns_merged"]) == (4, 11, 3)
    # 5100-0002 weighs 11, 5100-0001 weighs 3: each column takes its own heaviest non-blank value.
    assert (merged["source_type"], merged["subject_domain"], merged["subject_field"]) == ("journal", "D1", "F1")
    assert merged["subject_subfield"] == "S2"
    assert merged["works_to_citations_ratio"] == 0.36
    assert out["5100-0004"]["source_name"] == "acta x"
    assert out["5100-0005"]["source_name"] is None and out["5100-0005"]["works_to_citations_ratio"] is None


def test_consolidation_preserves_every_counter_sum(spark):
    rows = [(f"51{i:02d}-000{i % 3}", f"T{i % 4}", i, i // 2, i - i // 2, 2 * i, i, i, None, None, None, None, None, False) for i in range(20)]
    df = summary(spark, rows)
    out = J.consolidate_by_title(df)
    for c in ("works_total", "works_oa", "works_non_oa", "citations_total", "citations_oa", "citations_non_oa"):
        assert out.agg(F.sum(c)).first()[0] == df.agg(F.sum(c)).first()[0]


def test_merge_metadata_keeps_rows_and_is_idempotent(spark):
    base = summary(spark, [("5100-0001", "A", 1, 0, 1, 0, 0, 0, None, None, None, None, None, False), ("5100-0009", "B", 0, 0, 0, 3, 1, 2, None, None, None, None, None, False)])
    meta = spark.createDataFrame(
        [("S2", "5100-0001", "A", "Late Pub", "journal", "D", "F", "S"), ("S1", "5100-0001", "A", "Early Pub", "journal", "D", "F", "S")],
        "source_id string, issn_l string, source_name string, publisher string, source_type string, "
        "subject_domain string, subject_field string, subject_subfield string",
    )
    once = J.merge_journal_metadata(base, meta)
    twice = J.merge_journal_metadata(once, meta)
    assert once.count() == 2
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))
    assert {r["issn_l"]: r["publisher"] for r in once.collect()} == {"5100-0001": "Early Pub", "5100-0009": None}


def test_merge_metadata_fails_without_records(spark):
    base = summary(spark, [("5100-0001", "A", 1, 0, 1, 0, 0, 0, None, None, None, None, None, False)])
    empty = spark.createDataFrame([], "source_id string, issn_l string, publisher string, source_type string, subject_domain string, subject_field string, subject_subfield string")
    with pytest.raises(ValueError):
        J.merge_journal_metadata(base, empty)


def test_strongest_topic_wins_with_null_counts_and_ties(spark):
    topic = "struct<count:bigint, domain:struct<display_name:string>, field:struct<display_name:string>, subfield:struct<display_name:string>>"
    schema = f"id string, issn_l string, display_name string, host_organization_name string, type string, topics array<{topic}>, retrieved_at timestamp"

    def t(c, d):
        return (c, (d,), (d + "f",), (d + "s",))

    rows = [
        ("S1", " 5100-0001 ", "A", "P", "journal", [t(None, "n"), t(5, "first"), t(5, "second")], None),
        ("S2", "5100-0002", "", " ", "journal", [], None),
        ("S3", "5100-0003", "C", "P", "journal", None, None),
    ]
    df = spark.createDataFrame(rows, schema).withColumn("retrieved_at", F.current_timestamp())
    out = {r["source_id"]: r for r in flatten_journal_metadata(df).collect()}
    assert (out["S1"]["issn_l"], out["S1"]["subject_domain"], out["S1"]["subject_subfield"]) == ("5100-0001", "first", "firsts")
    assert out["S2"]["source_name"] is None and out["S2"]["publisher"] is None and out["S2"]["subject_domain"] is None
    assert out["S3"]["subject_field"] is None


def test_search_is_literal_and_case_insensitive(spark):
    df = spark.createDataFrame(
        [("100% Letters", "1", None), ("Acta_B", "2", "Pub"), ("Other", "3", "letters press")],
        "source_name string, issn_ls string, publishers string",
    )
    cols = ("source_name", "issn_ls", "publishers")
    assert sorted(r[1] for r in J.search_filter(df, " LETTERS ", cols).collect()) == ["1", "3"]
    assert [r[1] for r in J.search_filter(df, "%", cols).collect()] == ["1"]
    assert [r[1] for r in J.search_filter(df, "a_b", cols).collect()] == ["2"]
    assert J.search_filter(df, "   ", cols).count() == 3


def test_sorting_and_core_of_the_journal_table(spark):
    from citespark.operators.journals import core_journals, sort_journals

    rows = [("1", "beta", None, 5, 60), ("2", "Alpha", "Z press", 5, 25), ("3", None, "a press", 9, 10), ("4", "ALPHA", "b press", 7, 5)]
    table = spark.createDataFrame(rows, "issn_ls string, source_name string, publishers string, works_total long, citations_total long")
    for c in ("source_type", "subject_domain", "subject_field", "subject_subfield"):
        table = table.withColumn(c, F.lit(None).cast("string"))
    table = table.withColumn("works_to_citations_ratio", F.lit(1.0))

    def order(**how):
        return [r["issn_ls"] for r in sort_journals(table, **how).orderBy("rank").collect()]

    assert order() == ["2", "4", "3", "1"]
    assert order(sort_key="source_name", direction="asc") == ["3", "4", "2", "1"]
    assert order(sort_key="works_total", direction="asc") == ["1", "2", "4", "3"]
    core = core_journals(table).orderBy("rank").collect()
    assert [(r["name"], r["cumulative_citations"], r["cumulative_pct"], r["is_core"]) for r in core] == [
        ("beta", 60, 60.0, True), ("Alpha", 85, 85.0, True), ("3", 95, 95.0, False), ("ALPHA", 100, 100.0, False),
    ]
