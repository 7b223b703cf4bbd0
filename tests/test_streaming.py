"""Streaming jobs give the batch answer whatever the file split, arrival order or restarts."""

import datetime as dt
import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from citespark.operators.citations import works_by_journal_year
from citespark.operators.ingest import current_works
from citespark.sources.schemas import CITED_WORKS, WORKS
from citespark.streaming import jobs as S

UTC = dt.timezone.utc


def work(wid, issn, year, oa, day, cited=0):
    # Made-up work record: only the fields the streaming jobs read are filled.
    return {
        "id": wid, "display_name": f"T {wid}", "publication_year": year, "publication_date": None, "type": "article",
        "primary_location": {"source": {"id": None, "display_name": None, "issn_l": issn, "issn": None,
                                        "host_organization_name": None, "type": None}},
        "open_access": {"is_oa": oa, "oa_status": None}, "cited_by_count": cited, "apc_list": None,
        "primary_topic": None, "concepts": None, "funders": None, "referenced_works": None, "authorships": None,
        "retrieved_at": dt.datetime(2026, 9, day, 12, tzinfo=UTC),
    }


BATCHES = [
    [work("W1", "5100-0001", 2020, True, 10), work("W2", " 5100-0002 ", 2021, False, 10)],
    [work("W1", "5100-0003", 2020, False, 20, 5), work("W3", "5100-0001", None, None, 11)],
    [work("W1", "5100-0009", 2019, True, 5), work("W2", " 5100-0002 ", 2021, False, 10), work("W4", "  ", 2020, True, 12)],
]


def land(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i}"))


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_works_by_journal_year_stream_matches_batch_with_restarts(spark):
    landing, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    land(spark, landing, BATCHES[:1], WORKS)
    S.streaming_works_by_journal_year(spark, f"{landing}/*", root, max_files=1)
    land(spark, landing, BATCHES, WORKS)
    got = S.streaming_works_by_journal_year(spark, f"{landing}/*", root, max_files=1)
    again = S.streaming_works_by_journal_year(spark, f"{landing}/*", root, max_files=1)
    everything = spark.read.schema(WORKS).parquet(f"{landing}/*")
    expected = works_by_journal_year(current_works(everything, ["work_id", "issn_l", "publication_year", "is_oa"]))
    cols = ["issn_l", "publication_year", "works_total", "works_oa", "works_non_oa"]
    assert as_set(got.select(*cols)) == as_set(expected.select(*cols))
    assert as_set(again.select(*cols)) == as_set(got.select(*cols))
    # W1's newest record (day 20) wins over an older one that arrived last.
    assert ("5100-0003", 2020, 1, 0, 1) in as_set(got.select(*cols))


def test_incremental_ingest_keeps_latest_record_in_any_order(spark):
    landing, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    land(spark, landing, list(reversed(BATCHES)), WORKS)
    table = S.incremental_works_ingest(spark, f"{landing}/*", root, max_files=1)
    got = {r["work_id"]: r for r in table.collect()}
    assert sorted(got) == ["W1", "W2", "W3", "W4"]
    assert (got["W1"]["issn_l"], got["W1"]["cited_by_count"]) == ("5100-0003", 5)
    assert got["W2"]["issn_l"] == "5100-0002" and got["W4"]["issn_l"] is None
    rerun = S.incremental_works_ingest(spark, f"{landing}/*", root, max_files=1)
    assert as_set(rerun) == as_set(table)


def test_fetch_progress_counts_records_and_first_days(spark):
    works_dir, cited_dir, root = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    land(spark, works_dir, BATCHES, WORKS)
    cited = [[{"id": "C1", "issn_l": None, "source_name": None, "publication_year": None, "is_oa": None, "type": None,
               "retrieved_at": dt.datetime(2026, 9, 3, 23, 59, tzinfo=UTC)}]]
    land(spark, cited_dir, cited, CITED_WORKS)
    out = S.fetch_progress_by_day(spark, f"{works_dir}/*", f"{cited_dir}/*", root, max_files=1)
    got = {(r["dataset"], str(r["day"])): (r["records"], r["new_ids"]) for r in out.collect()}
    assert got[("works", "2026-09-05")] == (1, 1)
    assert got[("works", "2026-09-10")] == (3, 1)
    assert got[("works", "2026-09-20")] == (1, 0)
    assert got[("cited_works", "2026-09-03")] == (1, 1)
    assert sum(v[1] for k, v in got.items() if k[0] == "works") == 4
    assert out.agg(F.sum("records")).first()[0] == 8


def files_of(folder):
    return {(f.name, f.stat().st_mtime_ns) for f in Path(folder).rglob("part-*.parquet")}


def test_registered_job_resumes_where_it_stopped(spark):
    """A second run writes nothing; a new file adds its own rows and leaves the written ones alone."""
    from citespark.plans import jobs
    from citespark.session import lasting_path

    folder = tempfile.mkdtemp()
    table = lasting_path(spark, "incremental_works_ingest", folder) + "/records"
    spark.createDataFrame(BATCHES[0], WORKS).coalesce(1).write.parquet(f"{folder}/works.parquet")
    first = as_set(jobs.incremental_works_ingest(spark, folder))
    done = files_of(table)
    assert done and as_set(jobs.incremental_works_ingest(spark, folder)) == first
    assert files_of(table) == done
    spark.createDataFrame(BATCHES[1], WORKS).coalesce(1).write.mode("append").parquet(f"{folder}/works.parquet")
    assert len(jobs.incremental_works_ingest(spark, folder).collect()) == 3
    assert files_of(table) > done
    assert spark.read.parquet(table).count() == len(BATCHES[0]) + len(BATCHES[1])


def test_nothing_landed_gives_an_empty_table(spark):
    landing, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    assert S.cited_works_upsert(spark, landing, root).collect() == []
