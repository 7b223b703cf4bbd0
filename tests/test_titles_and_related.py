"""Title repair, related journals and the lookup file reader on small made-up input."""

import os
import tempfile
from itertools import combinations

from citespark.operators.related import related_journals
from citespark.operators.title_repair import restore_letters, title_repair_worklist
from citespark.sources.lookup_files import read_lookup_csv


def test_misread_letters_are_restored_once(spark):
    # Deliberately garbled titles, made up for the test.
    titles = {
        "Zeitschrift fÃ¼r Physik": "Zeitschrift für Physik",
        "Caf√© ≈†koda": "Café Škoda",
        "Ãƒ©": "Ã©",
        "Émile, Ärzte\nund Ã": "Émile, Ärzte\nund Ã",
    }
    df = spark.createDataFrame([(t,) for t in titles], "t string").select("t", restore_letters("t").alias("r"))
    assert {r["t"]: r["r"] for r in df.collect()} == titles


def test_title_worklist_names_the_first_problem(spark):
    rows = [
        ("1", "Acta  X", 1, 1), ("2", "acta x", 5, 0), ("3", "Acta X", 2, 2), ("4", "Acta X", 1, 1),
        ("5", None, 9, 0), ("6", " ", 0, 0), ("7", "RÃ©sumÃ©", 3, 0), ("8", "Résumé", 1, 0), ("9", "Fine", 50, 0),
    ]
    titled = spark.createDataFrame(rows, "issn_l string, source_name string, works_total long, citations_total long")
    records = [("S2", "5", "Later"), ("S1", "5", "Recorded"), ("S3", None, "Other")]
    metadata = spark.createDataFrame(records, "source_id string, issn_l string, source_name string")
    got = [tuple(r)[:5] for r in title_repair_worklist(titled, metadata).orderBy("rank").collect()]
    assert got == [
        (1, "5", None, "missing", "Recorded"),
        (2, "2", "acta x", "variant", "Acta X"),
        (3, "7", "RÃ©sumÃ©", "garbled", "Résumé"),
        (4, "1", "Acta  X", "variant", "Acta X"),
        (5, "6", " ", "missing", None),
    ]


def test_related_journals_match_a_plain_count(spark):
    issns = {"a": "a; a2", "a2": "a; a2", "b": "b", "c": "c", "d": "d"}
    cites = {"W1": ["a", "a2", "b", "b"], "W2": ["a", "b", "c"], "W3": ["a2", "c"], "W4": ["d"], "W5": ["b"]}
    edges = [(w, f"{w}{i}", True, j) for w, js in cites.items() for i, j in enumerate(js)]
    edges += [("W4", "x", False, None), ("W4", "y", True, None)]
    edges = spark.createDataFrame(edges, "citing_work_id string, cited_id string, resolved boolean, cited_issn_l string")
    by_title = spark.createDataFrame([(x,) for x in sorted(set(issns.values()))], "issn_ls string")
    citing = {}
    for w, js in cites.items():
        for j in js:
            citing.setdefault(issns[j], set()).add(w)
    expected = {}
    for x, y in combinations(sorted(citing), 2):
        if both := citing[x] & citing[y]:
            expected[x, y] = expected[y, x] = len(both), len(both) / len(citing[x] | citing[y])
    got = related_journals(edges, by_title).collect()
    assert {(r["issn_ls"], r["related_issn_ls"]): (r["works_both"], r["similarity"]) for r in got} == expected
    best = related_journals(edges, by_title, 1).collect()
    assert {r["issn_ls"]: r["rank"] for r in best} == {"a; a2": 1, "b": 1, "c": 1}


def test_pairs_of_journals_are_not_shuffled(spark):
    """Works that cite very many journals, one of which all of them cite."""
    works = {f"W{w}": ["j000", *(f"j{(w * 7 + i) % 150 + 1:03}" for i in range(120))] for w in range(30)}
    edges = [(w, True, j) for w, js in works.items() for j in js]
    edges = spark.createDataFrame(edges, "citing_work_id string, resolved boolean, cited_issn_l string")
    by_title = spark.createDataFrame([(f"j{i:03}",) for i in range(151)], "issn_ls string")
    related = related_journals(edges, by_title, 3)
    citing = {f"j{i:03}": {w for w, js in works.items() if f"j{i:03}" in js} for i in range(151)}
    expected = set()
    for a, of_a in citing.items():
        near = sorted((-len(of_a & of_b) / len(of_a | of_b), b, len(of_a & of_b)) for b, of_b in citing.items() if b != a and of_a & of_b)
        expected |= {(a, rank, b, both, -s) for rank, (s, b, both) in enumerate(near[:3], 1)}
    assert {tuple(r) for r in related.collect()} == expected
    plan = related._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_part" in plan and "Exchange hashpartitioning(issn_ls" not in plan


def test_lookup_file_keeps_every_row_despite_faulty_bytes(spark):
    path = os.path.join(tempfile.mkdtemp(), "names.csv")
    with open(path, "wb") as f:  # deliberately faulty, made up for the test
        f.write(b"\xef\xbb\xbfname,title\n \xef\xbb\xbf A1 ,Z\xfcrich\nB,\"say \"\"x\"\", y\n z\"\n,\n,only\nB,\\\n")
    got = [tuple(r) for r in read_lookup_csv(spark, path, ("name", "title")).collect()]
    assert got == [("A1", "Z�rich"), ("B", 'say "x", y\n z'), (None, "only"), ("B", "\\")]
