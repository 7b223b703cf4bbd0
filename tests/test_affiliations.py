"""The attribution cascade on a small made-up org chart and made-up affiliation texts."""

from pyspark.sql import functions as F

from citespark.functions.text_match import match_terms
from citespark.operators import affiliations as K

UNITS = [
    ("Biology", "Sciences", False),
    ("Cell Biology", "Medicine", False),
    ("Accounting", "Commerce", False),
    ("Accounting", "Business", False),
    ("Bioengineering", "Medicine", True),
    ("Bioengineering", "Engineering", True),
]
PATTERNS = [("Medicine", "Medical School"), ("Business", "Brannock School"), ("Law", "Law School"), ("Law", "LSX")]
HOME = "https://ids.example.org/I1"
HEALTH = "https://ids.example.org/I2"


def frames(spark, authorships):
    units = spark.createDataFrame(UNITS, "department_name string, school_or_division string, is_joint boolean")
    pats = spark.createDataFrame(PATTERNS, "school_or_division string, pattern string")
    auth = spark.createDataFrame(
        authorships,
        "work_id string, authorship_index int, author_id string, raw_affiliations array<string>, home_institution_ids array<string>",
    )
    return units, pats, auth


def classify(spark, authorships):
    from citespark.config import Institution

    units, pats, auth = frames(spark, authorships)
    ev = K.affiliation_evidence(auth, units, pats)
    inst = Institution(home_ids=(HOME, HEALTH), health_system_id=HEALTH)
    return units, ev, K.classify_affiliations(ev, units, inst)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_every_branch_of_the_cascade(spark):
    data = [
        ("w1", 0, "a1", ["Dept of Cell Biology, Calder"], [HOME]),
        ("w1", 1, "a2", ["Accounting, Brannock School"], [HOME]),
        ("w2", 0, "a3", ["Accounting group"], [HOME]),
        ("w2", 1, "a4", ["Bioengineering lab"], [HOME]),
        ("w3", 0, "a5", ["Calder LSX"], [HOME]),
        ("w3", 1, "a6", ["Calder hospital"], [HOME, HEALTH]),
        ("w3", 2, None, ["Calder University"], [HOME]),
        ("w4", 0, "a8", [], [HOME]),
    ]
    units, ev, classified = classify(spark, data)
    got = rows(classified, "work_id", "authorship_index", "department", "school", "method")
    assert got == sorted([
        ("w1", 0, "Cell Biology", "Medicine", "department"),
        ("w1", 1, "Accounting", "Business", "department"),
        ("w2", 0, "Accounting", None, "department"),
        ("w2", 1, "Bioengineering", "Engineering", "department"),
        ("w2", 1, "Bioengineering", "Medicine", "department"),
        ("w3", 0, None, "Law", "school"),
        ("w3", 1, None, "Medicine (unspecified)", "health_system"),
        ("w3", 2, None, None, "unclassified"),
        ("w4", 0, None, None, "unclassified"),
    ], key=str)
    statuses = rows(K.resolve_school(ev, units), "work_id", "authorship_index", "status")
    assert statuses == sorted([("w1", 0, "single"), ("w1", 1, "disambiguated"), ("w2", 0, "ambiguous"),
                               ("w2", 1, "joint"), ("w2", 1, "joint")])


def test_history_propagation_shared_appointments_and_overrides(spark):
    data = [
        ("w1", 0, "solo", ["Biology dept"], [HOME]),
        ("w2", 0, "solo", ["Calder University"], [HOME]),
        ("w1", 1, "two", ["Biology dept"], [HOME]),
        ("w3", 0, "two", ["Medical School"], [HOME]),
        ("w4", 0, "two", ["Calder University"], [HOME]),
        ("w5", 0, "nobody", ["Calder University"], [HOME]),
        ("w5", 1, "fixed", ["Biology dept"], [HOME]),
    ]
    units, ev, classified = classify(spark, data)
    known = K.known_units(classified, units)
    overrides = spark.createDataFrame([(" fixed", "Law "), ("fixed", "Zoo")], "author_id string, department_or_school string")
    cls = K.department_classification(classified, known, overrides)
    got = rows(cls, "work_id", "authorship_index", "unit", "method", "confident")
    assert got == sorted([
        ("w1", 0, "Biology", "department", True),
        ("w2", 0, "Biology", "propagated", True),
        ("w1", 1, "Biology", "department", True),
        ("w3", 0, "Medicine", "school", True),
        ("w4", 0, "Biology", "shared_appointment_unresolved", False),
        ("w4", 0, "Medicine", "shared_appointment_unresolved", False),
        ("w5", 0, None, "needs_review", False),
        ("w5", 1, "Law", "override", True),
    ], key=str)


def test_generic_school_dropped_when_author_has_a_department_there(spark):
    data = [("w1", 0, "a", ["Cell Biology"], [HOME]), ("w2", 0, "a", ["Medical School"], [HOME])]
    units, ev, classified = classify(spark, data)
    assert rows(K.known_units(classified, units), "author_id", "unit", "kind") == [("a", "Cell Biology", "department")]


def test_longest_name_wins_per_string(spark):
    data = [("w1", 0, "a", ["cell biology and BIOLOGY", "Biology"], [HOME])]
    _, ev, _ = classify(spark, data)
    assert rows(K.match_department(ev), "department") == [("Biology",), ("Cell Biology",)]


def test_terms_are_found_wherever_they_stand(spark):
    names = [f"department of {a}{b}" for a in ("bio", "geo", "astro", "law") for b in ("logy", "metry", "nomy", "")]
    terms = [*names, "lsx", "bio", "a", "school of law"]
    strings = ["the department of biology, lsx", "school of law and department of astronomy", "nothing", "bio", "x", "department of geo"]
    found = match_terms(
        spark.createDataFrame([(s,) for s in strings], "ls string"),
        spark.createDataFrame([(t, t.title()) for t in terms] + [("bio", "Second owner")], "term string, owner string"),
    )
    expected = {(s, t, t.title()) for s in strings for t in terms if t in s}
    expected |= {(s, "bio", "Second owner") for s in strings if "bio" in s}
    rows = [tuple(r) for r in found.select("ls", "term", "owner").collect()]
    assert len(rows) == len(expected) and set(rows) == expected
