"""Fetched JSON pages: good records are read beside damaged ones, and lookups resume.  All records are made up."""

import json
import tempfile
from pathlib import Path

from citespark.plans import pipeline

DAY = "2026-09-{:02}T08:00:00.250001Z"


def land(pages, name="pages"):
    folder = Path(tempfile.mkdtemp()) / name
    folder.mkdir()
    lines = [p if isinstance(p, str) else json.dumps({"meta": {"count": len(p)}, "results": p}) for p in pages]
    (folder / "batch.json").write_text("\n".join(lines) + "\n")
    return str(folder)


def work(number, year=2020, day=1, **funders):
    return {"id": f"https://x.org/W{number}", "display_name": f" Title {number}", "publication_year": year, "cited_by_count": 3, "retrieved_at": DAY.format(day), **funders}


def test_one_broken_record_costs_no_other(spark):
    broken = work(2, year="unknown", extra="ü")
    pages = [[work(1), broken, work(3)], "{\"results\": [{\"id\": ", [{"display_name": "no id"}, work(1, year=2021, day=2)], []]
    damaged = tempfile.mkdtemp() + "/damaged"
    rows = pipeline.ingest_result_pages(spark, land(pages), damaged).collect()
    assert {(r["work_id"][-2:], r["title"], r["publication_year"]) for r in rows} == {("W1", " Title 1", 2021), ("W3", " Title 3", 2020)}
    assert {r["retrieved_at"].microsecond for r in rows} == {250001}
    kept = {r["record"] for r in spark.read.parquet(damaged).collect()}
    assert pages[1] in kept and len(kept) == 3
    records = [json.loads(k) for k in kept - {pages[1]}]
    assert broken in records and pages[2][0] in records


def test_the_shape_of_funders_never_alters_a_name(spark):
    listed = [
        {"id": "https://x.org/F1", "name": " ", "display_name": "Fund One "}, {"id": "https://x.org/F2"},
        {"id": None, "name": None}, {"id": "https://x.org/F1", "name": "Fund, One", "display_name": "x"},
    ]
    grants = [{"funder": f.get("id"), "funder_display_name": n} for f, n in zip(listed, ["Fund One ", None, "", "Fund, One"], strict=True)]
    shapes = [{"funders": listed}, {"funders": {"awards": listed}}, {"grants": grants}, {"funders": [], "grants": grants}, {"funders": None}, {}]
    pages = land([[work(i, **shape) for i, shape in enumerate(shapes)]])
    names = {r["work_id"][-1]: r["funder_names"] for r in pipeline.ingest_result_pages(spark, pages, tempfile.mkdtemp() + "/damaged").collect()}
    assert [names[str(i)] for i in range(4)] == [["Fund One ", "F2", "Unknown Funder", "Fund, One"]] * 4
    assert names["4"] == names["5"] == []


def source(number, issn, day, publisher):
    topics = [{"count": 2, "field": {"display_name": "Law"}}, {"count": 9, "field": {"display_name": "Botany"}}]
    return {"id": f"S{number}", "issn_l": issn, "host_organization_name": publisher, "type": "journal", "topics": topics, "retrieved_at": DAY.format(day)}


def test_a_lookup_asks_only_for_unanswered_journals(spark):
    wanted = spark.createDataFrame([("5100-0001",), (" 5100-0002 ",), ("5100-0003",), (None,)], "issn_l string")
    first = land([[source(1, "5100-0001 ", 1, "Old"), source(1, "5100-0001", 2, "New"), source(9, "5100-0009", 1, "Nobody asked")], [source(7, "5100-0001", 1, "Twin")]])
    second = land([[source(1, "5100-0001", 9, "Newer"), source(2, "5100-0002", 5, "Late"), {"id": 5, "topics": "none"}]])
    table = tempfile.mkdtemp() + "/metadata"
    pipeline.continue_journal_lookup(spark, first, table, wanted)
    found = pipeline.continue_journal_lookup(spark, second, table, wanted)
    rows = {(r["issn_l"], r["source_id"], r["publisher"], r["subject_field"], r["run"]) for r in found.collect()}
    assert rows == {
        ("5100-0001", "S1", "New", "Botany", 1), ("5100-0001", "S7", "Twin", "Botany", 1), ("5100-0002", "S2", "Late", "Botany", 2)
    }
    again = pipeline.continue_journal_lookup(spark, second, table, wanted)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in found.collect()}
