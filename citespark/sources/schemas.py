"""Declared schemas of the landed catalogue records and the hand-kept lookups.

Records are always read with these schemas, never inferred, so a missing or
extra field in one landed file cannot change the shape of a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


NAMED = _s(("display_name", StringType()))

WORK_SOURCE = _s(
    ("id", StringType()),
    ("display_name", StringType()),
    ("issn_l", StringType()),
    ("issn", ArrayType(StringType())),
    ("host_organization_name", StringType()),
    ("type", StringType()),
)

AUTHORSHIP = _s(
    ("author_position", StringType()),
    ("author", _s(("id", StringType()), ("display_name", StringType()))),
    ("raw_affiliation_strings", ArrayType(StringType())),
    ("institutions", ArrayType(_s(("id", StringType()), ("ror", StringType())))),
)

WORKS = _s(
    ("id", StringType()),
    ("display_name", StringType()),
    ("publication_year", IntegerType()),
    ("publication_date", DateType()),
    ("type", StringType()),
    ("primary_location", _s(("source", WORK_SOURCE))),
    ("open_access", _s(("is_oa", BooleanType()), ("oa_status", StringType()))),
    ("cited_by_count", LongType()),
    ("apc_list", _s(("value", LongType()), ("currency", StringType()), ("value_usd", DoubleType()))),
    (
        "primary_topic",
        _s(("display_name", StringType()), ("subfield", NAMED), ("field", NAMED), ("domain", NAMED)),
    ),
    (
        "concepts",
        ArrayType(
            _s(("id", StringType()), ("display_name", StringType()), ("level", IntegerType()), ("score", DoubleType()))
        ),
    ),
    ("funders", ArrayType(_s(("id", StringType()), ("display_name", StringType()), ("name", StringType())))),
    ("referenced_works", ArrayType(StringType())),
    ("authorships", ArrayType(AUTHORSHIP)),
    ("retrieved_at", TimestampType()),
)

CITED_WORKS = _s(
    ("id", StringType()),
    ("issn_l", StringType()),
    ("source_name", StringType()),
    ("publication_year", IntegerType()),
    ("is_oa", BooleanType()),
    ("type", StringType()),
    ("retrieved_at", TimestampType()),
)

TOPIC = _s(("count", LongType()), ("domain", NAMED), ("field", NAMED), ("subfield", NAMED))

JOURNAL_SOURCES = _s(
    ("id", StringType()),
    ("issn_l", StringType()),
    ("display_name", StringType()),
    ("host_organization_name", StringType()),
    ("type", StringType()),
    ("topics", ArrayType(TOPIC)),
    ("retrieved_at", TimestampType()),
)

TITLE_OVERRIDES = _s(("issn_l", StringType()), ("title", StringType()))
PUBLISHER_ALIASES = _s(("source_publisher", StringType()), ("canonical_publisher", StringType()))
EXCLUDED_BOOK_SOURCES = _s(("source_name", StringType()))
TARGET_JOURNALS = _s(("issn_l", StringType()))
UNIT_LOOKUP = _s(("department_name", StringType()), ("school_or_division", StringType()), ("is_joint", BooleanType()))
SCHOOL_PATTERNS = _s(("school_or_division", StringType()), ("pattern", StringType()))
SCHOOL_ROLLUPS = _s(("school_or_division", StringType()), ("college", StringType()))
AUTHOR_OVERRIDES = _s(("author_id", StringType()), ("department_or_school", StringType()))

TABLES: dict[str, StructType] = {
    "works": WORKS,
    "cited_works": CITED_WORKS,
    "journal_sources": JOURNAL_SOURCES,
    "title_overrides": TITLE_OVERRIDES,
    "publisher_aliases": PUBLISHER_ALIASES,
    "excluded_book_sources": EXCLUDED_BOOK_SOURCES,
    "target_journals": TARGET_JOURNALS,
    "unit_lookup": UNIT_LOOKUP,
    "school_patterns": SCHOOL_PATTERNS,
    "school_rollups": SCHOOL_ROLLUPS,
    "author_overrides": AUTHOR_OVERRIDES,
}
