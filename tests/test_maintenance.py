from citespark.operators.maintenance import merge_refresh, publisher_alias_closure, refresh_change_report


def test_alias_closure_follows_chains_and_resolves_cycles(spark):
    aliases = spark.createDataFrame(
        [(" A ", "B"), ("B", "C"), ("X", "Y"), ("Y", "Z"), ("Z", "Y"), ("Q", "Q"), ("", "B"), ("B", "D")],
        "source_publisher string, canonical_publisher string",
    )
    sources = spark.createDataFrame([("C",), ("Lone",), (" ",), (None,)], "host_organization_name string")
    got = {r["publisher"]: (r["canonical"], r["hops"]) for r in publisher_alias_closure(aliases, sources).collect()}
    assert got == {
        "A": ("C", 2), "B": ("C", 1), "C": ("C", 0), "Lone": ("Lone", 0),
        "X": ("Y", 1), "Y": ("Y", 0), "Z": ("Y", 1),
    }


def test_refresh_merge_keeps_newer_record_and_is_idempotent(spark):
    schema = "work_id string, title string, cited_by_count long, is_oa boolean, retrieved_at timestamp"
    existing = spark.sql(
        "SELECT * FROM VALUES ('W1', 'a', 1L, false, timestamp'2026-09-01 00:00:00'),"
        " ('W1', 'a', 2L, false, timestamp'2026-09-05 00:00:00'), ('W2', 'b', 7L, true, timestamp'2026-09-02 00:00:00')"
        " AS t(work_id, title, cited_by_count, is_oa, retrieved_at)"
    )
    batch = spark.sql(
        "SELECT * FROM VALUES ('W1', 'a2', 9L, true, timestamp'2026-10-03 00:00:00'),"
        " ('W3', 'c', 0L, null, timestamp'2026-10-04 00:00:00') AS t(work_id, title, cited_by_count, is_oa, retrieved_at)"
    )
    assert existing.schema.simpleString().startswith("struct<work_id:string") and schema
    once = merge_refresh(existing, batch)
    got = {r["work_id"]: (r["cited_by_count"], r["updated"]) for r in once.collect()}
    assert got == {"W1": (9, True), "W2": (7, False), "W3": (0, True)}
    twice = merge_refresh(once.drop("updated"), batch)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_alias_closure_follows_a_long_chain_and_a_long_cycle(spark):
    links = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(200)] + [(f"c{i}", f"c{(i + 1) % 9}") for i in range(9)] + [("in", "c4")]
    aliases = spark.createDataFrame(links, "source_publisher string, canonical_publisher string")
    sources = spark.createDataFrame([("n200",)], "host_organization_name string")
    got = {r["publisher"]: (r["canonical"], r["hops"]) for r in publisher_alias_closure(aliases, sources).collect()}
    assert got == {
        **{f"n{i:03d}": ("n200", 200 - i) for i in range(201)},
        **{f"c{i}": ("c0", (9 - i) % 9) for i in range(9)},
        "in": ("c0", 6),
    }


def test_refresh_report_lists_only_changed_journals(spark):
    schema = "issn_l string, source_name string, works_total long, citations_total long"
    before = spark.createDataFrame([("1", "Old name", 3, 4), ("2", "Same", 1, 1), ("3", "Gone", 1, 0)], schema)
    after = spark.createDataFrame([("1", "New name", 3, 5), ("2", "Same", 1, 1), ("4", None, 0, 2)], schema)
    got = sorted(tuple(r) for r in refresh_change_report(before, after).collect())
    assert got == [("1", "New name", 3, 3, 4, 5), ("3", "Gone", 1, 0, 0, 0), ("4", None, 0, 0, 0, 2)]
