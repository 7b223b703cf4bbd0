"""From landed catalogue records to the current flat tables every report reads.

Records are fetched more than once: whole pages repeat and some works are
fetched again later with new counts.  Every table here keeps one current row
per id, the one retrieved last.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.config import Institution
from citespark.functions.columns import blank_to_null, first_non_blank, trimmed
from citespark.functions.ranking import latest_per_key

_SOURCE = "primary_location.source"

INGESTED_WORK_COLUMNS = [
    "work_id", "title", "publication_year", "publication_date", "type", "issn_l", "source_name", "publisher",
    "source_type", "is_oa", "oa_status", "cited_by_count", "apc_usd", "topic_field", "funder_names",
    "referenced_works", "retrieved_at",
]


def work_columns() -> dict[str, Column]:
    """The flat works table (name -> expression over one landed works row), plus
    further fields some reports read straight from the record."""
    return {**_ingested(), **_extra()}


def _ingested() -> dict[str, Column]:
    return {
        "work_id": F.col("id"),
        "title": blank_to_null("display_name"),
        "publication_year": F.col("publication_year"),
        "publication_date": F.col("publication_date"),
        "type": blank_to_null("type"),
        "issn_l": trimmed(f"{_SOURCE}.issn_l"),
        "source_name": blank_to_null(f"{_SOURCE}.display_name"),
        "publisher": blank_to_null(f"{_SOURCE}.host_organization_name"),
        "source_type": blank_to_null(f"{_SOURCE}.type"),
        "is_oa": F.col("open_access.is_oa"),
        "oa_status": blank_to_null("open_access.oa_status"),
        "cited_by_count": F.col("cited_by_count"),
        "apc_usd": F.col("apc_list.value_usd"),
        "topic_field": blank_to_null("primary_topic.field.display_name"),
        "funder_names": F.filter(
            F.transform(F.coalesce(F.col("funders"), F.array()), lambda f: first_non_blank(f["display_name"], f["name"])),
            lambda n: n.isNotNull(),
        ),
        "referenced_works": F.coalesce(F.col("referenced_works"), F.array().cast("array<string>")),
        "retrieved_at": F.col("retrieved_at"),
    }


def _extra() -> dict[str, Column]:
    return {
        "raw_title": F.col("display_name"),
        "raw_type": F.col("type"),
        "raw_oa_status": F.col("open_access.oa_status"),
        "raw_source_name": F.col(f"{_SOURCE}.display_name"),
        "source_id": F.col(f"{_SOURCE}.id"),
        "source_issns": F.col(f"{_SOURCE}.issn"),
        "concepts": F.col("concepts"),
        "funders": F.col("funders"),
        "authorships": F.col("authorships"),
        "institution_rors": institution_rors(),
    }


def institution_rors() -> Column:
    """Research-organisation ids of all institutions a work's authors name; the scan reads no other part of ``authorships``."""
    named = F.filter(F.col("authorships.institutions"), lambda i: i.isNotNull())
    return F.array_distinct(F.flatten(named)["ror"])


def current_works(works: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """The latest record of every work, flattened to the named columns.

    Only the requested fields are projected before the dedup shuffle, so the
    Parquet scan reads just those nested leaves.
    """
    names = list(columns) if columns is not None else INGESTED_WORK_COLUMNS
    exprs = work_columns()
    wanted = [n for n in names if n not in ("work_id", "retrieved_at")]
    flat = works.select(F.col("id").alias("work_id"), "retrieved_at", *[exprs[n].alias(n) for n in wanted])
    return latest_per_key(flat, "work_id").select(*names)


def ingest_works(works: DataFrame) -> DataFrame:
    """The flat works table: one current row per work id, blanks as NULL."""
    return current_works(works, INGESTED_WORK_COLUMNS)


_FUNDER = "struct<id: string, name: string, display_name: string>"
_GRANT = "struct<funder: string, funder_display_name: string>"

# Works as result pages carry them: funders are read as text, since their shape changed over the years.
PAGE_WORKS = (
    "id string, display_name string, publication_year int, cited_by_count bigint, retrieved_at timestamp, "
    f"funders string, grants array<{_GRANT}>"
)


def page_funder_names() -> Column:
    """One name per funder of a fetched record, whichever way the record lists them.

    The list is ``funders`` itself, ``funders.awards`` or, in the oldest records, ``grants``.
    A funder without a name goes by the end of its id.
    """

    def named(funder_id: Column, *names: Column) -> Column:
        tail = F.substring_index(funder_id, "/", -1)
        return first_non_blank(*names, tail, F.lit("Unknown Funder"))

    listed = F.when(F.col("funders").startswith("["), F.from_json("funders", f"array<{_FUNDER}>")).otherwise(
        F.from_json("funders", f"struct<awards: array<{_FUNDER}>>")["awards"]
    )
    from_funders = F.transform(listed, lambda f: named(f["id"], f["name"], f["display_name"]))
    from_grants = F.transform("grants", lambda g: named(g["funder"], g["funder_display_name"]))
    return F.coalesce(F.when(F.size(from_funders) > 0, from_funders), from_grants, F.array().cast("array<string>"))


def ingest_page_works(records: DataFrame) -> DataFrame:
    """One current row per work from the records (``PAGE_WORKS``) of result pages."""
    flat = records.select(
        F.col("id").alias("work_id"), F.col("display_name").alias("title"), "publication_year", "cited_by_count",
        page_funder_names().alias("funder_names"), "retrieved_at",
    )
    return latest_per_key(flat, "work_id")


def ingest_cited_works(cited_works: DataFrame) -> DataFrame:
    """One current record per cited work: its journal, year, open flag and type."""
    flat = cited_works.select(
        F.col("id").alias("cited_id"),
        trimmed("issn_l").alias("issn_l"),
        blank_to_null("source_name").alias("source_name"),
        "publication_year",
        "is_oa",
        blank_to_null("type").alias("type"),
        "retrieved_at",
    )
    return latest_per_key(flat, "cited_id")


def home_authorships(works: DataFrame, institution: Institution = Institution()) -> DataFrame:
    """One row per authorship of a current work carrying a home institution id.

    ``works`` are landed records.  Authorships are tagged with their position and
    filtered inside the array before the latest record is chosen, so a
    collaboration with hundreds of external authors sends a handful through the shuffle.
    """
    home_ids = list(institution.home_ids)
    home = F.array(*[F.lit(i) for i in home_ids])

    def is_home(x):
        return F.exists(F.coalesce(x["a"]["institutions"], F.array()), lambda i: i["id"].isin(*home_ids))

    tagged = F.transform(F.coalesce(F.col("authorships"), F.array()), lambda a, i: F.struct(i.alias("idx"), a.alias("a")))
    at_home = works.select(F.col("id").alias("work_id"), "retrieved_at", F.filter(tagged, is_home).alias("home"))
    exploded = latest_per_key(at_home, "work_id").select("work_id", F.explode("home").alias("x"))
    ids = F.array_sort(F.array_distinct(F.array_intersect(F.transform(F.col("x.a.institutions"), lambda i: i["id"]), home)))
    return exploded.select(
        "work_id",
        F.col("x.idx").cast("int").alias("authorship_index"),
        F.col("x.a.author.id").alias("author_id"),
        F.coalesce(F.col("x.a.raw_affiliation_strings"), F.array().cast("array<string>")).alias("raw_affiliations"),
        ids.alias("home_institution_ids"),
    )


def flatten_journal_metadata(journal_sources: DataFrame, key: Sequence[str] = ("source_id",)) -> DataFrame:
    """Publisher, type and the subject levels of the strongest topic of every source's latest record.

    The strongest topic is the highest ``count`` (NULL as 0), the earliest in
    array order on ties; all three levels come from that one topic.  The
    arg-max is an array expression evaluated per row, no shuffle.
    """
    flat = journal_sources.select(
        F.col("id").alias("source_id"),
        trimmed("issn_l").alias("issn_l"),
        blank_to_null("display_name").alias("source_name"),
        blank_to_null("host_organization_name").alias("publisher"),
        blank_to_null("type").alias("source_type"),
        "topics",
        "retrieved_at",
    )
    flat = latest_per_key(flat, key)
    ranked = F.transform(
        F.coalesce(F.col("topics"), F.array()),
        lambda t, i: F.struct(F.coalesce(t["count"], F.lit(0)).alias("c"), (-i).alias("o"), t.alias("t")),
    )
    top = F.array_max(ranked)["t"]
    return flat.select(
        "source_id",
        "issn_l",
        "source_name",
        "publisher",
        "source_type",
        blank_to_null(top["domain"]["display_name"]).alias("subject_domain"),
        blank_to_null(top["field"]["display_name"]).alias("subject_field"),
        blank_to_null(top["subfield"]["display_name"]).alias("subject_subfield"),
    )
