"""Attributing home authorships to departments and schools from affiliation text.

The cascade for one authorship, first rule that applies:

1. a department named in its text (longest name per string), with the
   department's school: every school of a joint department, the school the
   text names when a shared name sits under several, otherwise none;
2. a school named generically in its text;
3. the health-system institution id, credited to a fixed medical school;
4. unclassified.

Author-level evidence then fills gaps: an unclassified authorship inherits the
single unit its author is known for, or carries every candidate when the
author is known in several; manual overrides beat everything.

All text matching is done once per distinct lower-cased affiliation string
(``affiliation_evidence``), and every later step works on one row per
authorship.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citespark.config import Institution
from citespark.functions.columns import clean_text, is_blank
from citespark.functions.text_match import match_terms
from citespark.session import materialize
from citespark.operators.overview import pct

AUTH_KEY = ("work_id", "authorship_index")


def org_lookup(wide_chart: DataFrame) -> DataFrame:
    """The wide org chart (one column per school, department names beneath) as
    ``(department_name, school_or_division, is_joint)`` rows.

    A cell reading "Name (joint with Other School)" is a joint department:
    the annotation is removed from the name and the flag set.  Blank cells
    are dropped; a department listed twice under one school gives one row.
    """
    schools = wide_chart.columns
    long = wide_chart.unpivot([], schools, "school_or_division", "cell")
    cell = clean_text("cell")
    joint = F.coalesce(F.regexp_like(cell, F.lit(r"(?i)\(\s*joint with\b")), F.lit(False))
    name = F.when(joint, F.regexp_replace(cell, r"(?i)\s*\(\s*joint with[^)]*\)\s*$", "")).otherwise(cell)
    out = long.select(clean_text(name).alias("department_name"), clean_text("school_or_division").alias("school_or_division"), joint.alias("is_joint"))
    return out.where(F.col("department_name").isNotNull()).groupBy("department_name", "school_or_division").agg(
        F.max("is_joint").alias("is_joint")
    )


def clean_unit_lookup(unit_lookup: DataFrame) -> DataFrame:
    return (
        unit_lookup.select(
            clean_text("department_name").alias("department"),
            clean_text("school_or_division").alias("school"),
            F.coalesce(F.col("is_joint"), F.lit(False)).alias("is_joint"),
        )
        .where(F.col("department").isNotNull() & F.col("school").isNotNull())
        .groupBy("department", "school")
        .agg(F.max("is_joint").alias("is_joint"))
    )


def clean_school_patterns(school_patterns: DataFrame) -> DataFrame:
    return (
        school_patterns.select(clean_text("school_or_division").alias("school"), clean_text("pattern").alias("pattern"))
        .where(F.col("school").isNotNull() & F.col("pattern").isNotNull())
        .distinct()
    )


def dictionary(unit_lookup: DataFrame, school_patterns: DataFrame) -> DataFrame:
    """Every term a text can name: department names, school patterns and school names.

    Columns: ``term`` (lower-cased), ``kind`` ('department', 'pattern' or
    'school_name'), ``owner`` (the department or school it names) and ``len``.
    Built as one union of the cleaned lookup rows with a single final
    de-duplication.
    """
    dept = clean_text("department_name")
    school = clean_text("school_or_division")
    pat_school, pattern = clean_text(F.col("school_or_division")), clean_text(F.col("pattern"))
    rows = (
        unit_lookup.select(dept.alias("owner"), F.lit("department").alias("kind"), dept.alias("t"), school.alias("_req"))
        .unionByName(unit_lookup.select(school.alias("owner"), F.lit("school_name").alias("kind"), school.alias("t"), dept.alias("_req")))
        .unionByName(school_patterns.select(pat_school.alias("owner"), F.lit("school_name").alias("kind"), pat_school.alias("t"), pattern.alias("_req")))
        .unionByName(school_patterns.select(pat_school.alias("owner"), F.lit("pattern").alias("kind"), pattern.alias("t"), pattern.alias("_req")))
    )
    terms = rows.where(F.col("owner").isNotNull() & F.col("t").isNotNull() & F.col("_req").isNotNull())
    return terms.select(F.lower("t").alias("term"), "kind", "owner", F.length("owner").alias("len")).distinct()


def string_evidence(strings: DataFrame, terms: DataFrame) -> DataFrame:
    """Per distinct lower-cased string: the winning department, the schools its
    patterns name, and every school it names by pattern or by name."""
    hits = match_terms(strings, terms)
    dept_rank = F.when(F.col("kind") == "department", F.struct(-F.col("len"), F.col("owner")))
    return hits.groupBy("ls").agg(
        F.min_by(F.col("owner"), dept_rank).alias("department"),
        F.collect_set(F.when(F.col("kind") == "pattern", F.col("owner"))).alias("pattern_schools"),
        F.collect_set(F.when(F.col("kind") != "department", F.col("owner"))).alias("named_schools"),
    )


def affiliation_evidence(authorships: DataFrame, unit_lookup: DataFrame, school_patterns: DataFrame) -> DataFrame:
    """One row per home authorship with what its text names.

    Columns: the authorship key, ``author_id``, ``home_institution_ids``,
    ``has_text`` (a non-blank string), ``departments`` (distinct per-string
    winners), ``pattern_schools`` and ``named_schools`` (sorted, distinct).
    """
    strings = authorships.select(
        *AUTH_KEY, "author_id", "home_institution_ids", F.explode_outer("raw_affiliations").alias("s")
    ).withColumn("ls", F.lower("s"))
    distinct = strings.select("ls").where(F.col("ls").isNotNull() & (F.col("ls") != "")).distinct()
    # Written, so that the join back can split a string that very many authorships share.
    per_string = materialize(string_evidence(distinct, dictionary(unit_lookup, school_patterns)), "affiliation_strings")
    joined = strings.join(per_string, "ls", "left")

    def merged(c: str):
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.coalesce(c, F.array().cast("array<string>"))))))

    return joined.groupBy(*AUTH_KEY).agg(
        F.first("author_id").alias("author_id"),
        F.first("home_institution_ids").alias("home_institution_ids"),
        F.max(~is_blank("s")).alias("has_text"),
        F.array_sort(F.collect_set("department")).alias("departments"),
        merged("pattern_schools").alias("pattern_schools"),
        merged("named_schools").alias("named_schools"),
    )


def match_department(evidence: DataFrame) -> DataFrame:
    """One row per authorship and department its text names."""
    return evidence.select(*AUTH_KEY, "author_id", F.explode("departments").alias("department"))


def match_school(evidence: DataFrame) -> DataFrame:
    """One row per authorship and school its text names by a pattern."""
    return evidence.select(*AUTH_KEY, "author_id", F.explode("pattern_schools").alias("school"))


def department_schools(unit_lookup: DataFrame) -> DataFrame:
    """Per department: its candidate schools and whether any listing is joint."""
    return clean_unit_lookup(unit_lookup).groupBy("department").agg(
        F.array_sort(F.collect_set("school")).alias("candidates"),
        F.max("is_joint").alias("any_joint"),
    )


def resolve_school(evidence: DataFrame, unit_lookup: DataFrame) -> DataFrame:
    """Each department match with its school and how the school was decided.

    ``single``: the department sits under one school.  ``joint``: one row per
    school of a joint department.  ``disambiguated``: a shared name whose text
    names exactly one of its schools.  ``ambiguous``: school NULL.
    """
    matches = evidence.select(*AUTH_KEY, "author_id", "named_schools", F.explode("departments").alias("department"))
    with_cands = matches.join(department_schools(unit_lookup), "department", "left")
    named = F.array_intersect("candidates", "named_schools")
    n = F.size("candidates")
    schools = (
        F.when(n == 1, F.col("candidates"))
        .when(F.col("any_joint"), F.col("candidates"))
        .when(F.size(named) == 1, named)
        .otherwise(F.array(F.lit(None).cast("string")))
    )
    status = (
        F.when(n == 1, F.lit("single"))
        .when(F.col("any_joint"), F.lit("joint"))
        .when(F.size(named) == 1, F.lit("disambiguated"))
        .otherwise(F.lit("ambiguous"))
    )
    return with_cands.select(
        *AUTH_KEY, "author_id", "department", F.explode(schools).alias("school"), status.alias("status")
    )


def classify_affiliations(evidence: DataFrame, unit_lookup: DataFrame, institution: Institution = Institution()) -> DataFrame:
    """The cascade over one authorship's own text and institution ids; at least one row each."""
    resolved = resolve_school(evidence, unit_lookup)
    dept_rows = resolved.select(*AUTH_KEY, "author_id", "department", "school", F.lit("department").alias("method"))
    no_dept = evidence.where(F.size("departments") == 0)
    school_rows = no_dept.where(F.size("pattern_schools") > 0).select(
        *AUTH_KEY, "author_id", F.lit(None).cast("string").alias("department"), F.explode("pattern_schools").alias("school"),
        F.lit("school").alias("method"),
    )
    rest = no_dept.where(F.size("pattern_schools") == 0)
    health = F.array_contains("home_institution_ids", institution.health_system_id)
    other_rows = rest.select(
        *AUTH_KEY,
        "author_id",
        F.lit(None).cast("string").alias("department"),
        F.when(health, F.lit(institution.health_system_school)).alias("school"),
        F.when(health, F.lit("health_system")).otherwise(F.lit("unclassified")).alias("method"),
    )
    return dept_rows.unionByName(school_rows).unionByName(other_rows)


def known_units(classified: DataFrame, unit_lookup: DataFrame) -> DataFrame:
    """Each author's known units from their own texts, over all years.

    A school matched only generically is dropped when the author has a
    department in that school.
    """
    rows = classified.where(F.col("author_id").isNotNull())
    depts = rows.where(F.col("method") == "department").select(
        "author_id", *AUTH_KEY, F.col("department").alias("unit"), F.lit("department").alias("kind")
    )
    schools = rows.where(F.col("method") == "school").select(
        "author_id", *AUTH_KEY, F.col("school").alias("unit"), F.lit("school").alias("kind")
    )
    lookup = clean_unit_lookup(unit_lookup).select(F.col("department").alias("unit"), F.col("school").alias("covered"))
    covered = depts.select("author_id", "unit").distinct().join(lookup, "unit").select(
        "author_id", F.col("covered").alias("unit")
    ).distinct()
    schools = schools.join(covered, ["author_id", "unit"], "left_anti")
    both = depts.unionByName(schools).select("author_id", "unit", "kind", *AUTH_KEY).distinct()
    return both.groupBy("author_id", "unit", "kind").agg(F.count(F.lit(1)).alias("n_authorships"))


def _unclassified(classified: DataFrame) -> DataFrame:
    return classified.where((F.col("method") == "unclassified") & F.col("author_id").isNotNull()).select(
        *AUTH_KEY, "author_id"
    )


def _units_per_author(known: DataFrame) -> DataFrame:
    return known.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.array_sort(F.collect_list(F.struct("unit", "kind"))).alias("units"),
    )


def propagate_author_history(classified: DataFrame, known: DataFrame) -> DataFrame:
    """Unclassified authorships of authors known for exactly one unit, given that unit."""
    per_author = _units_per_author(known).where(F.col("n_units") == 1)
    return _unclassified(classified).join(per_author, "author_id").select(
        *AUTH_KEY, "author_id", F.col("units")[0]["unit"].alias("unit"), F.col("units")[0]["kind"].alias("kind")
    )


def shared_appointments(classified: DataFrame, known: DataFrame) -> DataFrame:
    """Unclassified authorships of authors known in several units, one row per candidate unit."""
    per_author = _units_per_author(known).where(F.col("n_units") >= 2)
    return (
        _unclassified(classified)
        .join(per_author, "author_id")
        .select(*AUTH_KEY, "author_id", F.explode("units").alias("u"))
        .select(*AUTH_KEY, "author_id", F.col("u.unit").alias("unit"), F.col("u.kind").alias("kind"),
                F.lit("shared_appointment_unresolved").alias("status"))
    )


def clean_author_overrides(overrides: DataFrame) -> DataFrame:
    """One unit per author, trimmed, blanks dropped, the smallest when listed with several."""
    cleaned = overrides.select(clean_text("author_id").alias("author_id"), clean_text("department_or_school").alias("unit"))
    return (
        cleaned.where(F.col("author_id").isNotNull() & F.col("unit").isNotNull())
        .groupBy("author_id")
        .agg(F.min("unit").alias("unit"))
    )


def apply_author_overrides(authorships: DataFrame, overrides: DataFrame) -> DataFrame:
    """Every authorship of an overridden author, assigned to the override unit."""
    return authorships.select(*AUTH_KEY, "author_id").join(clean_author_overrides(overrides), "author_id").select(
        *AUTH_KEY, "author_id", "unit"
    )


def department_classification(
    classified: DataFrame,
    known: DataFrame,
    overrides: DataFrame,
) -> DataFrame:
    """The full classification: one or more rows per home authorship with its unit, school, method and confidence.

    First rule that applies: a manual override; the authorship's own class
    (department, school, health system); for an unclassified authorship the
    single unit its author is known for ('propagated'), every unit of an
    author known in several ('shared_appointment_unresolved', not
    confident), else 'needs_review'.  Both author-level inputs are joined on
    ``author_id`` once; the rule is then a per-row expression.
    """
    per_author = known.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.array_sort(F.collect_list(F.struct("unit", "kind"))).alias("units"),
    )
    over = clean_author_overrides(overrides).withColumnRenamed("unit", "override")
    # Rows without an author id skip the author-keyed joins: they can be a
    # large share of all rows and would all hash to one join partition.
    known_authors = classified.where(F.col("author_id").isNotNull())
    rows = known_authors.join(over, "author_id", "left").join(per_author, "author_id", "left")
    anonymous = classified.where(F.col("author_id").isNull()).select(
        *classified.columns,
        F.lit(None).cast("string").alias("override"),
        F.lit(None).cast("long").alias("n_units"),
        F.lit(None).cast("array<struct<unit:string,kind:string>>").alias("units"),
    )
    rows = rows.unionByName(anonymous)

    def out(unit, school, method, conf):
        return F.struct(
            unit.cast("string").alias("unit"), school.cast("string").alias("school"),
            F.lit(method).alias("method"), F.lit(conf).alias("confident"),
        )

    none = F.lit(None)
    own = F.struct(
        F.when(F.col("method") == "department", F.col("department")).otherwise(F.col("school")).alias("unit"),
        F.when(F.col("method") == "department", F.col("school")).alias("school"),
        F.col("method").alias("method"),
        F.lit(True).alias("confident"),
    )
    choice = (
        F.when(F.col("override").isNotNull(), F.array(out(F.col("override"), none, "override", True)))
        .when(F.col("method") != "unclassified", F.array(own))
        .when(F.col("n_units") == 1, F.array(out(F.col("units")[0]["unit"], none, "propagated", True)))
        .when(
            F.col("n_units") >= 2,
            F.transform("units", lambda u: out(u["unit"], none, "shared_appointment_unresolved", False)),
        )
        .otherwise(F.array(out(none, none, "needs_review", False)))
    )
    exploded = rows.select(*AUTH_KEY, "author_id", F.explode(choice).alias("c"))
    return exploded.select(*AUTH_KEY, "author_id", "c.unit", "c.school", "c.method", "c.confident").distinct()


def review_worklist(classification: DataFrame, works: DataFrame) -> DataFrame:
    """Authors whose unclassifiable authorships are true unknowns, with their year span."""
    rows = classification.where(F.col("method") == "needs_review").join(
        works.select("work_id", "publication_year"), "work_id", "left"
    )
    return rows.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("authorships"),
        F.count_distinct("work_id").alias("works"),
        F.min("publication_year").alias("first_year"),
        F.max("publication_year").alias("last_year"),
    )


def authors_with_multiple_departments(classified: DataFrame, works: DataFrame) -> DataFrame:
    """Authors whose own papers name several departments: a clean move or interleaved years.

    Ranges are ordered by first year; they are disjoint when every range
    starts after the latest end of the ranges before it.
    """
    rows = classified.where((F.col("method") == "department") & F.col("author_id").isNotNull()).join(
        works.select("work_id", "publication_year"), "work_id"
    ).where(F.col("publication_year").isNotNull())
    ranges = rows.groupBy("author_id", "department").agg(
        F.min("publication_year").alias("y0"), F.max("publication_year").alias("y1")
    )
    w = Window.partitionBy("author_id").orderBy("y0", "department").rowsBetween(Window.unboundedPreceding, -1)
    flagged = ranges.withColumn("_overlap", F.coalesce(F.col("y0") <= F.max("y1").over(w), F.lit(False)))
    out = flagged.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_departments"),
        F.array_sort(F.collect_list("department")).alias("departments"),
        F.min("y0").cast("int").alias("first_year"),
        F.max("y1").cast("int").alias("last_year"),
        F.max("_overlap").alias("_interleaved"),
    )
    return out.where(F.col("n_departments") >= 2).select(
        "author_id", "n_departments", "departments", "first_year", "last_year",
        F.when(F.col("_interleaved"), F.lit("interleaved")).otherwise(F.lit("clean_split")).alias("pattern"),
    )


def affiliation_coverage(evidence: DataFrame) -> DataFrame:
    """Share of home authorships whose text names a department or a school pattern."""
    specific = (F.size("departments") > 0) | (F.size("pattern_schools") > 0)
    agg = evidence.agg(
        F.count(F.lit(1)).alias("authorships"),
        F.count_if(F.col("has_text")).alias("with_text"),
        F.count_if(specific).alias("specific"),
    )
    return agg.select("authorships", "with_text", "specific", pct("specific", "authorships").alias("specific_pct"))
