"""Journal-level tables: publishing beside citing, metadata, curated titles and title consolidation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.functions.columns import clean_text, half_up_ratio, is_blank, trimmed
from citespark.functions.ranking import global_rank, top_n
from citespark.operators.citations import COUNTERS
from citespark.session import materialize

SUBJECTS = ("subject_domain", "subject_field", "subject_subfield")
METADATA = ("publisher", "source_type", *SUBJECTS)
TEXT_COLUMNS = ("source_name", "issn_ls", "publishers", "source_type", *SUBJECTS)


def journal_names(works_current: DataFrame, cited_current: DataFrame) -> DataFrame:
    """The most frequent trimmed name per ISSN-L over current work and cited records.

    Each record counts once; ties go to the smallest name.  Names are
    counted per (ISSN-L, name) first, so a mega-journal contributes one row
    per distinct spelling, not one per record, to the final arg-max.
    """
    names = works_current.select("issn_l", trimmed("source_name").alias("name")).unionByName(
        cited_current.select("issn_l", trimmed("source_name").alias("name"))
    )
    counted = (
        names.where(F.col("issn_l").isNotNull() & F.col("name").isNotNull())
        .groupBy("issn_l", "name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy("issn_l").agg(F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("source_name"))


def journal_summary(by_journal_year: DataFrame, by_journal: DataFrame, names: DataFrame) -> DataFrame:
    """One row per journal published in or cited, with six counters (absent ones 0) and a name.

    Publish-only and cite-only journals are both kept by the full outer join.
    """
    published = by_journal_year.groupBy("issn_l").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("works_total", "works_oa", "works_non_oa")]
    )
    joined = published.join(by_journal, "issn_l", "full").join(names, "issn_l", "left")
    return joined.select(
        "issn_l", "source_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS]
    )


def metadata_per_issn(metadata: DataFrame) -> DataFrame:
    """One metadata record per ISSN-L: the one with the smallest source id."""
    usable = metadata.where(F.col("issn_l").isNotNull())
    best = F.min_by(F.struct(*[F.col(c) for c in METADATA]), F.col("source_id")).alias("m")
    return usable.groupBy("issn_l").agg(best).select("issn_l", *[F.col(f"m.{c}").alias(c) for c in METADATA])


def merge_journal_metadata(
    summary: DataFrame, metadata: DataFrame, check_nonempty: bool = True, source_records: DataFrame | None = None
) -> DataFrame:
    """The summary with publisher, source type and subjects attached; the row count never changes.

    Stale metadata columns already on the summary are dropped first, so
    merging twice gives the same rows.  An empty metadata table is an error:
    it means the fetch step did not run.  The check reads one row of
    ``source_records`` (the landed records the metadata came from) when given,
    which is cheaper than evaluating the flattened table.
    """
    probe = metadata if source_records is None else source_records
    if check_nonempty and probe.limit(1).count() == 0:
        raise ValueError("no journal metadata records: run the source fetch before merging")
    base = summary.drop(*[c for c in METADATA + ("has_metadata",) if c in summary.columns])
    meta = metadata_per_issn(metadata).withColumn("has_metadata", F.lit(True))
    merged = base.join(meta, "issn_l", "left")
    return merged.withColumn("has_metadata", F.coalesce(F.col("has_metadata"), F.lit(False)))


def clean_title_overrides(overrides: DataFrame) -> DataFrame:
    """Curated titles cleaned on read; one title per ISSN-L, the smallest when several."""
    cleaned = overrides.select(clean_text("issn_l").alias("issn_l"), clean_text("title").alias("title"))
    return (
        cleaned.where(F.col("issn_l").isNotNull() & F.col("title").isNotNull())
        .groupBy("issn_l")
        .agg(F.min("title").alias("override_title"))
    )


def apply_title_overrides(summary: DataFrame, overrides: DataFrame) -> DataFrame:
    """Curated titles replace the summary's name; ``overridden`` tells which rows changed."""
    joined = summary.join(clean_title_overrides(overrides), "issn_l", "left")
    return joined.withColumn("overridden", F.col("override_title").isNotNull()).withColumn(
        "source_name", F.coalesce(F.col("override_title"), F.col("source_name"))
    ).drop("override_title")


def _pick_by_weight(c: str) -> Column:
    """The non-blank value of ``c`` from the row with most works + citations, ties to the smaller ISSN-L."""
    weight = F.struct(-(F.col("works_total") + F.col("citations_total")), F.col("issn_l"))
    return F.min_by(F.col(c), F.when(~is_blank(c), weight)).alias(c)


def consolidate_by_title(summary: DataFrame) -> DataFrame:
    """Journals that share an exact title merged into one row.

    Untitled journals stay apart under ``MISSING_TITLE:<issn_l>``.  Counters
    are summed; ISSN-Ls are listed ascending; publishers in the order of their
    first ISSN-L; type and subjects come from the heaviest row, per column.
    One aggregate over the title key: one shuffle.
    """
    titled = summary.withColumn("_title", F.when(~is_blank("source_name"), F.col("source_name")))
    keyed = titled.withColumn("_key", F.coalesce(F.col("_title"), F.concat(F.lit("MISSING_TITLE:"), F.col("issn_l"))))
    pub = F.when(~is_blank("publisher"), F.struct(F.col("issn_l"), F.col("publisher")))
    grouped = keyed.groupBy("_key").agg(
        F.first("_title", ignorenulls=True).alias("source_name"),
        F.array_sort(F.collect_set(F.when(~is_blank("issn_l"), F.col("issn_l")))).alias("_issns"),
        F.array_sort(F.collect_list(pub)).alias("_pubs"),
        _pick_by_weight("source_type"),
        *[_pick_by_weight(c) for c in SUBJECTS],
        F.count_distinct("issn_l").alias("n_issns_merged"),
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS],
    )
    publishers = F.array_distinct(F.transform(F.col("_pubs"), lambda p: p["publisher"]))
    return grouped.select(
        "source_name",
        F.array_join("_issns", "; ").alias("issn_ls"),
        F.when(F.size(publishers) > 0, F.array_join(publishers, "; ")).alias("publishers"),
        "source_type",
        *SUBJECTS,
        "n_issns_merged",
        *COUNTERS,
        half_up_ratio("works_total", "citations_total", 2).alias("works_to_citations_ratio"),
    )


def order_summary(by_title: DataFrame) -> DataFrame:
    """Works descending, then citations descending, then ISSN-L list."""
    return by_title.orderBy(F.col("works_total").desc(), F.col("citations_total").desc(), F.col("issn_ls").asc())


def journal_metadata_audit(merged: DataFrame, by_title: DataFrame) -> DataFrame:
    """What the metadata merge and the title consolidation matched, as one row of counts."""
    a = merged.agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.count_if(F.col("has_metadata")).alias("with_metadata"),
        F.count_if(F.col("publisher").isNotNull()).alias("with_publisher"),
        F.count_if(is_blank("source_name")).alias("untitled"),
    )
    b = by_title.agg(
        F.count(F.lit(1)).alias("title_groups"),
        F.count_if(F.col("n_issns_merged") > 1).alias("merged_groups"),
    )
    return side_by_side(a, b)


def side_by_side(*rows: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row aggregates (stacked, then folded with max)."""
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    cols = [c for r in rows for c in r.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def browse_order() -> list[Column]:
    return [F.col("works_total").desc(), F.col("citations_total").desc(), F.col("issn_ls").asc()]


def journal_browse_table(by_title: DataFrame) -> DataFrame:
    """Every consolidated journal with its position in the browse order, ranked without a single-task sort."""
    cols = [
        "issn_ls", "source_name", "publishers", "source_type", *SUBJECTS,
        "works_total", "works_oa", "citations_total", "citations_oa", "works_to_citations_ratio",
    ]
    ranked = global_rank(by_title.select(*cols), browse_order())
    return ranked.select("rank", *cols)


def search_filter(df: DataFrame, q: str | None, columns=TEXT_COLUMNS) -> DataFrame:
    """Rows where the trimmed, lower-cased phrase is a literal substring of any text column.

    ``contains`` is a plain substring test, so '%' and '_' carry no meaning.
    NULL columns never match; an empty phrase keeps every row.
    """
    phrase = (q or "").strip().lower()
    if not phrase:
        return df
    cond = None
    for c in columns:
        hit = F.coalesce(F.lower(F.col(c)).contains(F.lit(phrase)), F.lit(False))
        cond = hit if cond is None else cond | hit
    return df.where(cond)


def search_journals(by_title: DataFrame, q: str) -> DataFrame:
    """Consolidated journals whose text fields contain ``q``, every match."""
    return search_filter(by_title, q).select("issn_ls", "source_name")


def browse_journals(by_title: DataFrame, q: str, cap: int = 500) -> DataFrame:
    """The first ``cap`` matches of ``q`` by citations made, with the total match count on every row."""
    matched = search_filter(by_title, q).select("issn_ls", "source_name", "citations_total", "works_total")
    matched = materialize(matched, "browse_matches")
    matches = matched.count()
    order = [F.col("citations_total").desc(), F.col("issn_ls").asc()]
    top = top_n(matched, order, cap)
    return top.select(
        F.col("rank").cast("int"), "issn_ls", "source_name", "citations_total", "works_total",
        F.lit(matches).cast("long").alias("matches"),
    )


def clean_targets(targets: DataFrame) -> DataFrame:
    return targets.select(clean_text("issn_l").alias("issn_l")).where(F.col("issn_l").isNotNull()).distinct()


def target_journal_slice(summary: DataFrame, targets: DataFrame) -> DataFrame:
    """The summary restricted to a curated ISSN-L list; each journal once however often listed."""
    return summary.join(clean_targets(targets), "issn_l", "left_semi")


def summary_or_fallback(by_title: DataFrame | None, by_issn: DataFrame) -> DataFrame:
    """The consolidated table, or the per-ISSN summary shaped like it when none was built."""
    if by_title is not None:
        return by_title
    return by_issn.withColumnsRenamed({"issn_l": "issn_ls", "publisher": "publishers"})


def rankable_journals(by_title: DataFrame, metric: str) -> DataFrame:
    """Rows with a positive ``metric`` whose type is journal or unknown."""
    st = F.col("source_type")
    return by_title.where((F.col(metric) > 0) & (is_blank(st) | (st == "journal")))


def top_journals(by_title: DataFrame, metric: str, n: int = 15) -> DataFrame:
    """The ``n`` journals with the largest ``metric``, named by title or, failing that, ISSN-Ls."""
    rows = rankable_journals(by_title, metric).select(
        F.coalesce(F.when(~is_blank("source_name"), F.col("source_name")), F.col("issn_ls")).alias("name"),
        "issn_ls",
        F.col(metric).alias("count"),
    )
    ranked = top_n(rows, [F.col("count").desc(), F.col("issn_ls").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "name", "issn_ls", F.col("count").cast("long"))


def journal_trend_by_year(by_journal_year: DataFrame, matrix: DataFrame, by_title: DataFrame) -> DataFrame:
    """Per consolidated journal and year: works published that year and citations made that year.

    Shows rising and fading titles for subscription reviews.  Works count by
    publication year, citations by the citing work's year; a NULL year is its
    own row.  Both inputs are small per-journal aggregates.
    """
    members = by_title.select(F.explode(F.split("issn_ls", "; ")).alias("issn_l"), "issn_ls", "source_name")
    works = by_journal_year.select(
        "issn_l", F.col("publication_year").alias("year"), "works_total", F.lit(0).cast("long").alias("citations_total")
    )
    cites = matrix.groupBy("issn_l", F.col("citing_year").alias("year")).agg(
        F.lit(0).cast("long").alias("works_total"), F.sum("citations_total").cast("long").alias("citations_total")
    )
    rows = works.unionByName(cites).join(members, "issn_l")
    return rows.groupBy("issn_ls", "source_name", "year").agg(
        F.sum("works_total").cast("long").alias("works_total"),
        F.sum("citations_total").cast("long").alias("citations_total"),
    )


SORT_KEYS = ("source_name", "issn_ls", "publishers", "source_type", *SUBJECTS, "works_total", "citations_total", "works_to_citations_ratio")


def sort_journals(by_title: DataFrame, q: str = "", sort_key: str = "publishers", direction: str = "desc") -> DataFrame:
    """Every match of ``q`` ranked by any column of the journal table, in either direction.

    Text is compared without regard to case; a missing value is smaller than any
    other; ties keep the order of the browse table.
    """
    if sort_key not in SORT_KEYS or direction not in ("asc", "desc"):
        raise ValueError(f"sort by one of {', '.join(SORT_KEYS)}, asc or desc")
    key = F.lower(sort_key) if dict(by_title.dtypes)[sort_key] == "string" else F.col(sort_key)
    first = key.asc_nulls_first() if direction == "asc" else key.desc_nulls_last()
    ranked = global_rank(search_filter(by_title, q).select("issn_ls", *[c for c in SORT_KEYS if c != "issn_ls"]), [first, *browse_order()])
    return ranked.select("rank", "issn_ls", *[c for c in SORT_KEYS if c != "issn_ls"])


def core_journals(by_title: DataFrame, coverage: int = 80) -> DataFrame:
    """Cited journals by citations made, with running totals; the core is the shortest
    run from the top that reaches ``coverage`` percent of all citations."""
    rows = rankable_journals(by_title, "citations_total").select(
        "issn_ls", F.coalesce(F.when(~is_blank("source_name"), F.col("source_name")), F.col("issn_ls")).alias("name"), "citations_total"
    )
    order = [F.col("citations_total").desc(), F.col("issn_ls").asc()]
    ranked = global_rank(rows, order, running=("citations_total", "cumulative_citations"))
    total = rows.agg(F.sum("citations_total").alias("_all"))
    before = F.col("cumulative_citations") - F.col("citations_total")
    return ranked.join(total).select(
        "rank", "issn_ls", "name", "citations_total", "cumulative_citations",
        half_up_ratio("cumulative_citations", "_all", 1, 100).alias("cumulative_pct"),
        (before * 100 < F.col("_all") * coverage).alias("is_core"),
    )
