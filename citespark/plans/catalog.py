"""Lazily derived tables over one data folder.

A ``Catalog`` reads the landed tables of a folder and builds the current and
derived tables every job shares (current works, current cited records, the
citation edges, the journal summary, the consolidated journal table).  Each is
a lazy DataFrame built once per catalog, so one job that needs several of them
plans them from the same objects.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.config import Institution, ReportWindow
from citespark.operators import citations as C
from citespark.operators import ingest as I
from citespark.operators import journals as J
from citespark.session import materialize
from citespark.sources.tables import read_table


class Catalog:
    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        institution: Institution = Institution(),
        window: ReportWindow = ReportWindow(),
        before: dict[str, Column] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.institution = institution
        self.window = window
        self.before = before or {}  # per table, only rows retrieved before this time

    def raw(self, name: str) -> DataFrame:
        table = read_table(self.spark, self.data_dir, name)
        return table.where(F.col("retrieved_at") < self.before[name]) if name in self.before else table

    def works(self, *columns: str) -> DataFrame:
        """Current works with just the named columns (the scan reads only those fields)."""
        return I.current_works(self.raw("works"), columns or None)

    @cached_property
    def journal_works(self) -> DataFrame:
        """Current works with every field the journal tables read, written once so
        the edge table, the per-journal counts and the name vote share one
        scan and one dedup shuffle of the landed works."""
        works = self.works("work_id", "issn_l", "source_name", "publication_year", "is_oa", "referenced_works")
        return materialize(works, "journal_works")

    @cached_property
    def cited(self) -> DataFrame:
        return materialize(I.ingest_cited_works(self.raw("cited_works")), "cited_current")

    @cached_property
    def metadata(self) -> DataFrame:
        return I.flatten_journal_metadata(self.raw("journal_sources"))

    @cached_property
    def edges(self) -> DataFrame:
        return C.resolve_citations(self.journal_works, self.cited)

    @cached_property
    def by_journal_year(self) -> DataFrame:
        return C.works_by_journal_year(self.journal_works)

    @cached_property
    def matrix(self) -> DataFrame:
        return C.citations_by_journal_year(self.edges)

    @cached_property
    def by_journal(self) -> DataFrame:
        return C.citations_by_journal(self.matrix)

    @cached_property
    def summary(self) -> DataFrame:
        names = J.journal_names(self.journal_works, self.cited)
        return J.journal_summary(self.by_journal_year, self.by_journal, names)

    @cached_property
    def merged(self) -> DataFrame:
        return J.merge_journal_metadata(self.summary, self.metadata, source_records=self.raw("journal_sources"))

    @cached_property
    def titled(self) -> DataFrame:
        return J.apply_title_overrides(self.merged, self.raw("title_overrides"))

    @cached_property
    def by_title(self) -> DataFrame:
        return J.consolidate_by_title(self.titled)

    @cached_property
    def home_authorships(self) -> DataFrame:
        return I.home_authorships(self.raw("works"), self.institution)
