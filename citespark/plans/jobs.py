"""Every report as a job over one data folder: ``job(spark, data_dir) -> DataFrame``.

The folder holds the landed tables as ``<name>.parquet``.  Each job reads
only the tables and fields it needs and returns a lazy DataFrame; nothing is
collected.  Parameters default to the home institution's settings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark import __version__
from citespark.config import HOME_ROR, ReportWindow
from citespark.functions.columns import timestamp_utc
from citespark.operators import affiliations as K
from citespark.operators import citations as C
from citespark.operators import estimates as E
from citespark.operators import journals as J
from citespark.operators import live as L
from citespark.operators import maintenance as M
from citespark.operators import overview as O
from citespark.operators import packages as P
from citespark.operators import units as U
from citespark.operators.classifier import learned_department_classifier as _learned
from citespark.operators.ingest import INGESTED_WORK_COLUMNS
from citespark.operators.related import related_journals as _related
from citespark.operators.title_repair import title_repair_worklist as _title_repair
from citespark.plans.catalog import Catalog
from citespark.streaming import jobs as S
from citespark.session import kept, lasting_path, materialize, state_of_files
from citespark.sources.tables import table_path

STAT_COLUMNS = ("work_id", "is_oa", "cited_by_count", "issn_l")
LIVE_COLUMNS = (
    "work_id", "publication_date", "institution_rors", "is_oa", "raw_oa_status", "cited_by_count", "apc_usd",
    "concepts", "funders", "raw_source_name", "source_id", "source_issns",
)
CLASS_COLUMNS = ("work_id", "raw_type", "raw_source_name", "raw_title", "publication_year", "is_oa", "cited_by_count")


# ---- ingest -------------------------------------------------------------------------------------


def ingest_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).works(*INGESTED_WORK_COLUMNS)


def ingest_cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).cited


def ingest_home_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).home_authorships


def flatten_journal_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).metadata


# ---- citations and journals ---------------------------------------------------------------------


def resolve_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).edges


def works_by_journal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).by_journal_year


def citations_by_journal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).matrix


def citations_by_journal_cited_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.citations_by_journal_cited_year(Catalog(spark, data_dir).matrix)


def citations_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).by_journal


def cited_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cited_age_profile(Catalog(spark, data_dir).matrix)


def journal_subscription_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).summary


def merge_journal_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).merged.select(
        "issn_l", "source_name", "works_total", "citations_total", *J.METADATA
    )


def apply_title_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).titled.select("issn_l", "source_name", "overridden")


def consolidate_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.order_summary(Catalog(spark, data_dir).by_title)


def journal_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return J.journal_trend_by_year(c.by_journal_year, c.matrix, c.by_title)


def journal_metadata_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return J.journal_metadata_audit(c.titled, c.by_title)


def journal_browse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.journal_browse_table(Catalog(spark, data_dir).by_title)


def browse_journals(spark: SparkSession, data_dir: str, q: str = " Letters ", cap: int = 500) -> DataFrame:
    return J.browse_journals(Catalog(spark, data_dir).by_title, q, cap)


def sort_journals(
    spark: SparkSession, data_dir: str, q: str = "", sort_key: str = "publishers", direction: str = "desc"
) -> DataFrame:
    return J.sort_journals(Catalog(spark, data_dir).by_title, q, sort_key, direction)


def core_journals(spark: SparkSession, data_dir: str, coverage: int = 80) -> DataFrame:
    return J.core_journals(Catalog(spark, data_dir).by_title, coverage)


def related_journals(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    c = Catalog(spark, data_dir)
    # Written once: both the journal table and the lists of journals per work read the edges.
    c.edges = materialize(C.counted_edges(c.edges).drop("cited_id"), "counted_edges")
    return _related(c.edges, c.by_title, n)


def publisher_package_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    closed = P.closed_citations(C.distinct_cited_ids(c.journal_works), c.cited)
    return P.publisher_package_usage(c.merged, c.raw("publisher_aliases"), closed)


def title_repair_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return _title_repair(c.titled, c.metadata)


def search_journals(spark: SparkSession, data_dir: str, q: str = " ACTA ") -> DataFrame:
    return J.search_journals(Catalog(spark, data_dir).by_title, q)


def target_journal_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return J.target_journal_slice(c.summary, c.raw("target_journals")).select(
        "issn_l", "source_name", "works_total", "citations_total"
    )


def publisher_alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return M.publisher_alias_closure(c.raw("publisher_aliases"), c.raw("journal_sources"))


# ---- overview -----------------------------------------------------------------------------------


def overview_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.overview_stats(Catalog(spark, data_dir).works(*STAT_COLUMNS))


def publication_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.publication_trends(Catalog(spark, data_dir).works("work_id", "publication_year"))


def oa_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.oa_breakdown(Catalog(spark, data_dir).works("work_id", "raw_oa_status"))


def top_funders(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_funders(Catalog(spark, data_dir).works("work_id", "funder_names"))


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return O.top_publishers(c.merged, c.raw("publisher_aliases"))


def top_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_subjects(Catalog(spark, data_dir).by_title)


def top_journals_published(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.top_journals(Catalog(spark, data_dir).by_title, "works_total")


def top_journals_cited(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.top_journals(Catalog(spark, data_dir).by_title, "citations_total")


def top_cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    works = Catalog(spark, data_dir).works("work_id", "raw_title", "publication_year", "is_oa", "cited_by_count")
    return O.top_cited_works(works)


def _classed(c: Catalog) -> DataFrame:
    return O.with_work_class(c.works(*CLASS_COLUMNS), c.raw("excluded_book_sources"))


def work_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classed(Catalog(spark, data_dir)).select("work_id", "work_class")


def books_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.books_summary(_classed(Catalog(spark, data_dir)))


def top_book_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_book_series(_classed(Catalog(spark, data_dir)))


def top_cited_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_cited_books(_classed(Catalog(spark, data_dir)))


def other_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.other_types(_classed(Catalog(spark, data_dir)))


def top_work_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_work_fields(Catalog(spark, data_dir).works("work_id", "topic_field"))


def apc_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.apc_total(Catalog(spark, data_dir).works("work_id", "apc_usd"))


def apc_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    works = c.works("work_id", "issn_l", "publication_year", "apc_usd")
    return O.apc_by_publisher(works, J.metadata_per_issn(c.metadata), c.raw("publisher_aliases"))


def fiscal_year_report(spark: SparkSession, data_dir: str, fiscal_year: int = 2025) -> DataFrame:
    works = Catalog(spark, data_dir).works(
        "work_id", "raw_title", "publication_date", "raw_type", "raw_source_name", "issn_l", "is_oa"
    )
    return O.fiscal_year_report(works, fiscal_year)


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return M.data_freshness({n: c.raw(n) for n in ("works", "cited_works", "journal_sources")})


# ---- interactive selection ----------------------------------------------------------------------


def _selected(spark, data_dir, rors, y0, y1, *more: str) -> DataFrame:
    columns = dict.fromkeys([*LIVE_COLUMNS, *more])
    return L.live_filter_works(Catalog(spark, data_dir).works(*columns), rors, y0, y1)


def live_filter_works(
    spark: SparkSession, data_dir: str, rors: Sequence[str] = (HOME_ROR,), y0: int = 2015, y1: int = 2024
) -> DataFrame:
    return _selected(spark, data_dir, rors, y0, y1).select("work_id", "publication_date")


def live_corpus_stats(spark, data_dir, rors=(HOME_ROR,), y0=2015, y1=2024) -> DataFrame:
    return L.live_corpus_stats(_selected(spark, data_dir, rors, y0, y1))


def top_concepts(spark, data_dir, rors=(HOME_ROR,), y0=2015, y1=2024) -> DataFrame:
    return L.top_concepts(_selected(spark, data_dir, rors, y0, y1))


def top_venues(spark, data_dir, rors=(HOME_ROR,), y0=2015, y1=2024) -> DataFrame:
    return L.top_venues(_selected(spark, data_dir, rors, y0, y1))


def most_cited_subset(spark, data_dir, rors=(HOME_ROR,), y0=2015, y1=2024, n: int = 500) -> DataFrame:
    return L.most_cited_subset(_selected(spark, data_dir, rors, y0, y1), n)


def live_oa_breakdown(spark, data_dir, rors=(HOME_ROR,), y0=2015, y1=2024) -> DataFrame:
    return L.live_oa_breakdown(_selected(spark, data_dir, rors, y0, y1))


def live_top_funders(spark, data_dir, rors=(HOME_ROR,), y0=2015, y1=2024) -> DataFrame:
    return L.live_top_funders(_selected(spark, data_dir, rors, y0, y1))


def live_publication_trends(spark, data_dir, rors=(HOME_ROR,), y0=2015, y1=2024) -> DataFrame:
    return L.live_publication_trends(_selected(spark, data_dir, rors, y0, y1, "publication_year"))


def live_top_cited_works(spark, data_dir, rors=(HOME_ROR,), y0=2015, y1=2024) -> DataFrame:
    return L.live_top_cited_works(_selected(spark, data_dir, rors, y0, y1, "publication_year", "raw_title"))


# ---- maintenance --------------------------------------------------------------------------------


def pending_reference_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return C.pending_reference_ids(c.works("work_id", "referenced_works"), c.raw("cited_works"))


def pending_source_issns(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return M.pending_source_issns(c.raw("works"), c.raw("cited_works"), c.raw("journal_sources"))


def distinct_cited_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_cited_ids(Catalog(spark, data_dir).works("work_id", "referenced_works"))


# ---- estimates ----------------------------------------------------------------------------------


def approx_distinct_cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return E.distinct_cited_works(C.distinct_cited_ids(c.works("work_id", "referenced_works")), c.cited)


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_citation_quantiles(Catalog(spark, data_dir).works("work_id", "issn_l", "cited_by_count"))


# ---- affiliations -------------------------------------------------------------------------------


class Attribution:
    """The classification run's intermediate tables over one catalog.

    The per-authorship text evidence is written once per run.  The finished
    classification is kept for later runs, for as long as the landed works and the
    lookups stay the same; with ``tables``, the folder of an earlier
    ``build_classification``, that run's classification is read instead.  The
    rule-based classes in between are a cheap projection of the evidence and
    are not written.
    """

    def __init__(self, c: Catalog, tables: str | None = None):
        self.c = c
        self.tables = tables

    def kept(self, name: str, build, *settings) -> DataFrame:
        """A finished table of an earlier run over the same input and settings, or a new one."""
        if self.tables:
            return self.c.spark.read.parquet(f"{self.tables.rstrip('/')}/{name}")
        inputs = ("works", "unit_lookup", "school_patterns", "school_rollups", "author_overrides")
        files = state_of_files(self.c.spark, [table_path(self.c.data_dir, n) for n in inputs])
        asked = repr((__version__, self.c.institution, sorted((k, str(v)) for k, v in self.c.before.items()), *settings))
        return kept(self.c.spark, name, f"{files}-{hashlib.sha256(asked.encode()).hexdigest()[:16]}", build)

    @cached_property
    def evidence(self) -> DataFrame:
        c = self.c
        ev = K.affiliation_evidence(c.home_authorships, c.raw("unit_lookup"), c.raw("school_patterns"))
        return materialize(ev, "affiliation_evidence")

    @cached_property
    def classified(self) -> DataFrame:
        return K.classify_affiliations(self.evidence, self.c.raw("unit_lookup"), self.c.institution)

    @cached_property
    def known(self) -> DataFrame:
        return K.known_units(self.classified, self.c.raw("unit_lookup"))

    @cached_property
    def classification(self) -> DataFrame:
        return self.kept(
            "work_classification",
            lambda: K.department_classification(self.classified, self.known, self.c.raw("author_overrides")),
        )


def _attr(spark, data_dir) -> Attribution:
    return Attribution(Catalog(spark, data_dir))


def match_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.match_department(_attr(spark, data_dir).evidence)


def resolve_school(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _attr(spark, data_dir)
    return K.resolve_school(a.evidence, a.c.raw("unit_lookup")).drop("author_id")


def match_school(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.match_school(_attr(spark, data_dir).evidence)


def classify_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attr(spark, data_dir).classified


def prune_school_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attr(spark, data_dir).known


def propagate_author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _attr(spark, data_dir)
    return K.propagate_author_history(a.classified, a.known)


def shared_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _attr(spark, data_dir)
    return K.shared_appointments(a.classified, a.known)


def apply_author_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return K.apply_author_overrides(c.home_authorships, c.raw("author_overrides"))


def department_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return _attr(spark, data_dir).classification


def classification_review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _attr(spark, data_dir)
    return K.review_worklist(a.classification, a.c.works("work_id", "publication_year"))


def authors_with_multiple_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _attr(spark, data_dir)
    return K.authors_with_multiple_departments(a.classified, a.c.works("work_id", "publication_year"))


def affiliation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.affiliation_coverage(_attr(spark, data_dir).evidence)


def learned_department_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _attr(spark, data_dir)
    return _learned(a.c.home_authorships, a.classification)


# ---- unit reports -------------------------------------------------------------------------------


class UnitReports:
    """Credit and the shared inputs of every unit report.

    Credits are kept from run to run like the classification they rest on, so only
    the first report after new data reads affiliation text.  ``tables`` names the folder of
    an earlier ``build_classification`` whose credits to read instead; its window
    must be the same.  ``before`` leaves out records retrieved later.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        window: ReportWindow = ReportWindow(),
        tables: str | None = None,
        before: dict[str, Column] | None = None,
    ):
        self.c = Catalog(spark, data_dir, window=window, before=before)
        self.a = Attribution(self.c, tables)
        self.window = window

    @cached_property
    def credits(self) -> DataFrame:
        def build() -> DataFrame:
            works = self.c.works("work_id", "publication_year")
            lookups = self.c.raw("unit_lookup"), self.c.raw("school_rollups")
            return U.unit_credits(self.a.classification, works, *lookups, self.window)

        return self.a.kept("unit_credits", build, self.window)

    @property
    def classed(self) -> DataFrame:
        return _classed(self.c)


def unit_credits(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    return UnitReports(spark, data_dir, tables=tables).credits


def unit_stats(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_stats(u.credits, u.c.edges)


def unit_trends(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_trends(u.credits, u.c.works("work_id", "publication_year"))


def unit_oa_breakdown(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_oa_breakdown(u.credits, u.c.works("work_id", "raw_oa_status"))


def unit_top_journals_published(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_top_journals_published(u.credits, u.c.works("work_id", "issn_l"), u.c.by_title)


def unit_top_journals_cited(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_top_journals_cited(u.credits, u.c.edges, u.c.by_title)


def unit_top_subjects(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_top_subjects(u.credits, u.c.works("work_id", "issn_l"), u.c.by_title)


def unit_top_funders(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_top_funders(u.credits, u.c.works("work_id", "funder_names"))


def unit_top_publishers(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_top_publishers(u.credits, u.c.works("work_id", "issn_l"), u.c.merged, u.c.raw("publisher_aliases"))


def unit_top_cited_works(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    works = u.c.works("work_id", "raw_title", "publication_year", "cited_by_count")
    return U.unit_top_cited_works(u.credits, works)


def unit_books_and_other(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_books_and_other(u.credits, u.classed)


def unit_top_book_series(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_top_book_series(u.credits, u.classed)


def unit_top_cited_books(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.unit_top_cited_books(u.credits, u.classed)


def footnote_skew(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.footnote_skew(U.unit_stats(u.credits, u.c.edges))


def book_funnel(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.book_funnel(u.classed, u.c.home_authorships, u.a.classification, u.window)


def journal_usage_by_unit(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.journal_usage_by_unit(u.credits, u.c.journal_works, u.c.edges, u.c.by_title)


def spot_check_authors(spark: SparkSession, data_dir: str, max_books: int = 3, tables: str | None = None) -> DataFrame:
    u = UnitReports(spark, data_dir, tables=tables)
    return U.spot_check_authors(u.credits, u.classed, u.c.home_authorships, u.c.works("work_id", "authorships"), max_books)


def unit_credit_changes(
    spark: SparkSession, data_dir: str, refresh_start: datetime = datetime(2026, 9, 18, tzinfo=timezone.utc)
) -> DataFrame:
    """Works whose unit credit a refresh changed: credits kept from before it against those of today."""
    start = F.lit(refresh_start)
    before = UnitReports(spark, data_dir, before={"works": start}).credits
    after = UnitReports(spark, data_dir)
    refetched = after.c.raw("works").where(F.col("retrieved_at") >= start).select(F.col("id").alias("work_id"))
    return U.unit_credit_changes(before, after.credits, refetched)


def refresh_change_report(
    spark: SparkSession, data_dir: str, works_since: date = date(2026, 9, 18), cited_since: date = date(2026, 10, 17)
) -> DataFrame:
    """What changed since the refresh that began at midnight UTC of the given days."""
    began = {"works": works_since, "cited_works": cited_since}
    before = Catalog(spark, data_dir, before={k: timestamp_utc(d.year, d.month, d.day) for k, d in began.items()})
    return M.refresh_change_report(before.summary, Catalog(spark, data_dir).summary)


# ---- streaming ----------------------------------------------------------------------------------


def _landing(data_dir: str, name: str) -> str:
    """A glob naming the landed table, whether it is one file or a folder of parts.

    A file stream needs a folder or a glob; the one-character class keeps the
    pattern from matching anything but the table itself.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def incremental_works_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.incremental_works_ingest(spark, _landing(data_dir, "works"), lasting_path(spark, "incremental_works_ingest", data_dir))


def streaming_cited_works_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cited_works_upsert(spark, _landing(data_dir, "cited_works"), lasting_path(spark, "cited_works_upsert", data_dir))


def streaming_works_by_journal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lasting_path(spark, "streaming_works_by_journal_year", data_dir)
    return S.streaming_works_by_journal_year(spark, _landing(data_dir, "works"), root)


def fetch_progress_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    root = lasting_path(spark, "fetch_progress_by_day", data_dir)
    return S.fetch_progress_by_day(spark, _landing(data_dir, "works"), _landing(data_dir, "cited_works"), root)
