"""Unit reports: crediting recent works to departments, schools and colleges, and
the per-unit statistics and rankings built on that credit.

Credit is never prorated: a work counts in full for every unit any of its home
authors belongs to, once per unit however many co-authors share it.  A unit's
totals come from its own credits, never from summing its departments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.config import ReportWindow
from citespark.functions.columns import clean_text, half_up_ratio, is_blank, trimmed
from citespark.functions.ranking import count_top_n, top_n_per_group
from citespark.operators.affiliations import clean_unit_lookup
from citespark.operators.overview import canonical_publisher, display_title, oa_status
from citespark.session import materialize

UNIT = ("unit_kind", "unit_name")


def in_window(works: DataFrame, window: ReportWindow) -> DataFrame:
    return works.where(F.col("publication_year").between(window.first_year, window.as_of_year))


def unit_credits(
    classification: DataFrame,
    works: DataFrame,
    unit_lookup: DataFrame,
    school_rollups: DataFrame,
    window: ReportWindow = ReportWindow(),
) -> DataFrame:
    """One row per recent work and credited unit, confident when any confident row credits it.

    A unit that names a department credits the department and its school:
    the resolved school of a 'department' row, otherwise the department's
    single school, or all schools of a joint one.  Any other unit is a
    school.  Every credited school credits its college.
    """
    recent = in_window(works.select("work_id", "publication_year"), window).select("work_id")
    rows = classification.where(F.col("unit").isNotNull()).join(recent, "work_id", "left_semi")
    rows = rows.select("work_id", trimmed("unit").alias("unit"), "school", "method", "confident")

    lookup = clean_unit_lookup(unit_lookup)
    per_dept = lookup.groupBy("department").agg(
        F.array_sort(F.collect_set("school")).alias("_cands"), F.max("is_joint").alias("_joint")
    )
    tagged = rows.join(per_dept, F.col("unit") == F.col("department"), "left")
    is_dept = F.col("department").isNotNull()
    implied = (
        F.when(F.size("_cands") == 1, F.col("_cands"))
        .when(F.col("_joint"), F.col("_cands"))
        .otherwise(F.array().cast("array<string>"))
    )
    dept_schools = F.when(F.col("method") == "department", F.array_compact(F.array("school"))).otherwise(implied)
    dept_credit = tagged.where(is_dept).select("work_id", F.lit("department").alias("unit_kind"), F.col("unit").alias("unit_name"), "confident")
    school_credit = tagged.select(
        "work_id",
        F.explode(F.when(is_dept, dept_schools).otherwise(F.array("unit"))).alias("unit_name"),
        "confident",
    ).withColumn("unit_kind", F.lit("school"))
    rollups = school_rollups.select(clean_text("school_or_division").alias("unit_name"), clean_text("college").alias("college"))
    rollups = rollups.where(F.col("unit_name").isNotNull() & F.col("college").isNotNull()).groupBy("unit_name").agg(
        F.min("college").alias("college")
    )
    college_credit = school_credit.join(rollups, "unit_name").select(
        "work_id", F.lit("college").alias("unit_kind"), F.col("college").alias("unit_name"), "confident"
    )
    credits = dept_credit.unionByName(school_credit.select("work_id", "unit_kind", "unit_name", "confident")).unionByName(
        college_credit
    )
    return credits.groupBy("work_id", *UNIT).agg(F.max("confident").alias("confident"))


def unit_credit_changes(before: DataFrame, after: DataFrame, refetched: DataFrame) -> DataFrame:
    """Work and unit pairs whose credit differs between two credit tables.

    ``refetched`` holds the ids of works whose own record is new (repeats allowed).
    Where it lacks the work, the credit moved because other papers changed what its
    authors are known for.
    """

    def named(credits: DataFrame, name: str) -> DataFrame:
        return credits.select("work_id", *UNIT, F.when(F.col("confident"), "confident").otherwise("footnote").alias(name))

    both = named(before, "credit_before").join(named(after, "credit_after"), ["work_id", *UNIT], "full")
    changed = both.where(~F.col("credit_before").eqNullSafe(F.col("credit_after")))
    new = refetched.select("work_id").distinct().withColumn("refetched", F.lit(True))
    return changed.join(new, "work_id", "left").withColumn("refetched", F.coalesce("refetched", F.lit(False)))


def confident(credits: DataFrame) -> DataFrame:
    return credits.where(F.col("confident")).select("work_id", *UNIT)


def citations_made_per_work(edges: DataFrame) -> DataFrame:
    """Counted edges per citing work."""
    counted = edges.where(F.col("resolved") & F.col("cited_issn_l").isNotNull())
    return counted.groupBy(F.col("citing_work_id").alias("work_id")).agg(F.count(F.lit(1)).alias("_made"))


def unit_stats(credits: DataFrame, edges: DataFrame) -> DataFrame:
    """Works published and citations made per unit, confident and footnote credit apart."""
    rows = credits.join(citations_made_per_work(edges), "work_id", "left").withColumn("_made", F.coalesce("_made", F.lit(0)))
    c = F.col("confident")
    return rows.groupBy(*UNIT).agg(
        F.count_if(c).alias("works_published_confident"),
        F.count_if(~c).alias("works_published_footnote"),
        F.coalesce(F.sum(F.when(c, F.col("_made"))), F.lit(0)).cast("long").alias("citations_made_confident"),
        F.coalesce(F.sum(F.when(~c, F.col("_made"))), F.lit(0)).cast("long").alias("citations_made_footnote"),
    )


def unit_trends(credits: DataFrame, works: DataFrame) -> DataFrame:
    """Confidently credited works per unit and publication year."""
    rows = confident(credits).join(works.select("work_id", "publication_year"), "work_id")
    return rows.groupBy(*UNIT, F.col("publication_year").alias("year")).agg(F.count(F.lit(1)).alias("count")).where(
        F.col("year").isNotNull()
    )


def unit_oa_breakdown(credits: DataFrame, works: DataFrame) -> DataFrame:
    """Confidently credited works per unit and open-access status, NULL status as closed."""
    rows = confident(credits).join(works.select("work_id", "raw_oa_status"), "work_id")
    return rows.groupBy(*UNIT, oa_status().alias("status")).agg(F.count(F.lit(1)).alias("count"))


def journal_of_issn(by_title: DataFrame) -> DataFrame:
    """Each member ISSN-L of the consolidated table with its row's name and list, journal-type rows only."""
    journals = by_title.where(is_blank("source_type") | (F.col("source_type") == "journal"))
    return journals.select(
        F.explode(F.split("issn_ls", "; ")).alias("issn_l"),
        "issn_ls",
        F.coalesce(F.when(~is_blank("source_name"), F.col("source_name")), F.col("issn_ls")).alias("name"),
    )


def _rank_journals(counted: DataFrame, n: int) -> DataFrame:
    ranked = top_n_per_group(counted, list(UNIT), [F.col("count").desc(), F.col("issn_ls").asc()], n)
    return ranked.select(*UNIT, F.col("rank").cast("int"), "name", "issn_ls", "count")


def _works_per_issn(credits: DataFrame, works: DataFrame) -> DataFrame:
    """Confidently credited works per unit and ISSN-L.  Rankings count before they look a
    journal up, so one that holds a third of all works meets the journal table as a row per unit."""
    rows = confident(credits).join(works.select("work_id", "issn_l"), "work_id").where(F.col("issn_l").isNotNull())
    return rows.groupBy(*UNIT, "issn_l").agg(F.count(F.lit(1)).alias("_n"))


def _top_names(counted: DataFrame, n: int) -> DataFrame:
    """Per unit, the names with the largest sums of ``_n``, ties by name."""
    summed = counted.groupBy(*UNIT, "name").agg(F.sum("_n").cast("long").alias("count"))
    ranked = top_n_per_group(summed, list(UNIT), [F.col("count").desc(), F.col("name").asc()], n)
    return ranked.select(*UNIT, F.col("rank").cast("int"), "name", "count")


def unit_top_journals_published(credits: DataFrame, works: DataFrame, by_title: DataFrame, n: int = 15) -> DataFrame:
    """Per unit, the journals its recent confident works appear in most."""
    rows = _works_per_issn(credits, works).join(journal_of_issn(by_title), "issn_l")
    return _rank_journals(rows.groupBy(*UNIT, "issn_ls", "name").agg(F.sum("_n").cast("long").alias("count")), n)


def unit_top_journals_cited(credits: DataFrame, edges: DataFrame, by_title: DataFrame, n: int = 15) -> DataFrame:
    """Per unit, the journals its recent confident works cite most.

    Edges are first reduced to (work, cited journal) counts, so the join with
    credits multiplies journals per work by units, not edges by units; these are
    summed per unit and ISSN-L before the journal is looked up.
    """
    counted_edges = edges.where(F.col("resolved") & F.col("cited_issn_l").isNotNull())
    per_work = counted_edges.groupBy(F.col("citing_work_id").alias("work_id"), F.col("cited_issn_l").alias("issn_l")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_issn = confident(credits).join(per_work, "work_id").groupBy(*UNIT, "issn_l").agg(F.sum("_n").alias("_n"))
    rows = per_issn.join(journal_of_issn(by_title), "issn_l")
    counted = rows.groupBy(*UNIT, "issn_ls", "name").agg(F.sum("_n").cast("long").alias("count"))
    return _rank_journals(counted, n)


def unit_top_funders(credits: DataFrame, works: DataFrame, n: int = 15) -> DataFrame:
    """Per unit, the funders its recent confident works mention most."""
    rows = confident(credits).join(works.select("work_id", "funder_names"), "work_id")
    return count_top_n(rows.select(*UNIT, F.explode("funder_names").alias("name")), "name", n, UNIT)


def unit_top_publishers(credits: DataFrame, works: DataFrame, merged: DataFrame, aliases: DataFrame, n: int = 15) -> DataFrame:
    """Per unit, the publishers of the journals its recent confident works appear in, aliases merged."""
    pubs = canonical_publisher(merged.select("issn_l", "publisher"), aliases).where(F.col("publisher").isNotNull())
    return _top_names(_works_per_issn(credits, works).join(pubs.withColumnRenamed("publisher", "name"), "issn_l"), n)


def _top_cited(rows: DataFrame, n: int) -> DataFrame:
    rows = rows.where(F.col("cited_by_count").isNotNull())
    ranked = top_n_per_group(rows, list(UNIT), [F.col("cited_by_count").desc(), F.col("work_id").asc()], n)
    return ranked.select(
        *UNIT, F.col("rank").cast("int"), "work_id", display_title().alias("title"),
        F.col("publication_year").alias("year"), F.col("cited_by_count").alias("citations"),
    )


def unit_top_cited_works(credits: DataFrame, works: DataFrame, n: int = 20) -> DataFrame:
    """Per unit, its most-cited recent confidently credited works."""
    rows = confident(credits).join(works.select("work_id", "raw_title", "publication_year", "cited_by_count"), "work_id")
    return _top_cited(rows, n)


def _confident_classed(credits: DataFrame, works_classed: DataFrame) -> DataFrame:
    return confident(credits).join(works_classed, "work_id")


def unit_books_and_other(credits: DataFrame, works_classed: DataFrame) -> DataFrame:
    """Per unit with confident credit: recent books, open books and Other works."""
    rows = _confident_classed(credits, works_classed.select("work_id", "work_class", "is_oa"))
    book = F.col("work_class") == "Book"
    return rows.groupBy(*UNIT).agg(
        F.count_if(book).alias("books"),
        F.count_if(book & F.coalesce(F.col("is_oa"), F.lit(False))).alias("oa_books"),
        F.count_if(F.col("work_class") == "Other").alias("other"),
    )


def unit_top_book_series(credits: DataFrame, works_classed: DataFrame, n: int = 15) -> DataFrame:
    """Per unit, the venues or series carrying most of its recent confident books."""
    rows = _confident_classed(credits, works_classed.where(F.col("work_class") == "Book").select("work_id", "raw_source_name"))
    return count_top_n(rows.select(*UNIT, trimmed("raw_source_name").alias("series")), "series", n, UNIT)


def unit_top_cited_books(credits: DataFrame, works_classed: DataFrame, n: int = 20) -> DataFrame:
    """Per unit, its most-cited recent confident books."""
    books = works_classed.where(F.col("work_class") == "Book").select(
        "work_id", "raw_title", "publication_year", "cited_by_count"
    )
    return _top_cited(_confident_classed(credits, books), n)


def footnote_skew(stats: DataFrame) -> DataFrame:
    """Footnote works' share of a unit's citations made against their share of its works."""
    rows = stats.where(F.col("works_published_footnote") > 0)
    work_pct = half_up_ratio("works_published_footnote", F.col("works_published_confident") + F.col("works_published_footnote"), 1, 100)
    cite_pct = half_up_ratio("citations_made_footnote", F.col("citations_made_confident") + F.col("citations_made_footnote"), 1, 100)
    out = rows.select(*UNIT, work_pct.alias("footnote_work_pct"), cite_pct.alias("footnote_citation_pct"))
    return out.withColumn("skew", F.col("footnote_citation_pct") - F.col("footnote_work_pct"))


def book_funnel(
    works_classed: DataFrame, authorships: DataFrame, classification: DataFrame, window: ReportWindow = ReportWindow()
) -> DataFrame:
    """Where books drop out of unit credit, over all years and within the window."""
    books = works_classed.where(F.col("work_class") == "Book").select("work_id", "publication_year")
    home = authorships.select("work_id").distinct().withColumn("_home", F.lit(True))
    text = (
        authorships.where(F.exists("raw_affiliations", lambda s: ~is_blank(s)))
        .select("work_id").distinct().withColumn("_text", F.lit(True))
    )
    classified = classification.where(F.col("confident")).select("work_id").distinct().withColumn("_cls", F.lit(True))
    flags = books.join(home, "work_id", "left").join(text, "work_id", "left").join(classified, "work_id", "left")
    flags = flags.withColumn(
        "_window", F.coalesce(F.col("publication_year").between(window.first_year, window.as_of_year), F.lit(False))
    )

    def funnel(df: DataFrame, scope: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("books"),
            F.count_if(F.col("_home").isNotNull()).alias("with_home_authorship"),
            F.count_if(F.col("_text").isNotNull()).alias("with_text"),
            F.count_if(F.col("_cls").isNotNull()).alias("classified"),
        ).select(F.lit(scope).alias("scope"), "*")

    return funnel(flags, "all").unionByName(funnel(flags.where("_window"), "window"))


def unit_top_subjects(credits: DataFrame, works: DataFrame, by_title: DataFrame, n: int = 15) -> DataFrame:
    """Per unit, the subject fields of the journals its recent confident works appear in most.

    A work takes the field of the consolidated journal holding its ISSN-L;
    works in journals without a field are left out.  Shows a unit's
    disciplinary spread next to its journal list.
    """
    fields = by_title.where(~is_blank("subject_field")).select(
        F.explode(F.split("issn_ls", "; ")).alias("issn_l"), F.col("subject_field").alias("name")
    )
    return _top_names(_works_per_issn(credits, works).join(fields, "issn_l"), n)


def journal_usage_by_unit(credits: DataFrame, works: DataFrame, edges: DataFrame, by_title: DataFrame) -> DataFrame:
    """Per consolidated journal and unit: works published in it and citations made to it.

    Shows whom a cancellation affects.  Edges are first reduced to counts per work
    and journal, so a heavily cited journal does not multiply by units.
    """
    units = confident(credits)
    members = by_title.select(F.explode(F.split("issn_ls", "; ")).alias("issn_l"), "issn_ls", "source_name")
    made = edges.where(F.col("resolved") & F.col("cited_issn_l").isNotNull())
    made = made.groupBy(F.col("citing_work_id").alias("work_id"), F.col("cited_issn_l").alias("issn_l")).agg(F.count(F.lit(1)).alias("cited"))
    published = works.select("work_id", "issn_l", F.lit(1).alias("published"), F.lit(0).alias("cited"))
    uses = published.unionByName(made.withColumn("published", F.lit(0))).where(F.col("issn_l").isNotNull())
    per_issn = uses.join(units, "work_id").groupBy("issn_l", *UNIT).agg(F.sum("published").alias("published"), F.sum("cited").alias("cited"))
    per_journal = per_issn.join(members, "issn_l").groupBy("issn_ls", *UNIT).agg(
        F.first("source_name").alias("source_name"),
        F.sum("published").cast("long").alias("works_published"),
        F.sum("cited").cast("long").alias("citations_made"),
    )
    per_journal = materialize(per_journal, "journal_usage")
    totals = per_journal.groupBy(*UNIT).agg(F.sum("citations_made").alias("_all"))
    share = F.coalesce(half_up_ratio("citations_made", "_all", 1, 100), F.lit(0.0))
    return per_journal.join(totals, list(UNIT)).select(
        "issn_ls", *UNIT, "source_name", "works_published", "citations_made", share.alias("citations_pct")
    )


def spot_check_authors(credits: DataFrame, works_classed: DataFrame, authorships: DataFrame, works: DataFrame, max_books: int = 3) -> DataFrame:
    """Books of departments with at most ``max_books`` that rest on one home author.

    A wrong institution tag on that author would change the department's count
    much.  ``works`` has the authorships that the author's name is read from.
    """
    books = works_classed.where(F.col("work_class") == "Book").select("work_id", "raw_title", "publication_year")
    of_dept = materialize(confident(credits).where("unit_kind = 'department'").join(books, "work_id"), "department_books")
    few = of_dept.groupBy("unit_name").agg(F.count(F.lit(1)).alias("books_in_department")).where(F.col("books_in_department") <= max_books)
    alone = (
        authorships.groupBy("work_id")
        .agg(
            F.min("author_id").alias("author_id"),
            F.max("author_id").alias("_last"),
            F.max(is_blank("author_id")).alias("_unknown"),
            F.min("authorship_index").alias("_index"),
        )
        .where((F.col("author_id") == F.col("_last")) & ~F.col("_unknown"))
    )
    named = of_dept.join(few, "unit_name").join(alone, "work_id").join(works.select("work_id", "authorships"), "work_id")
    return named.select(
        F.col("unit_name").alias("department"), "work_id", "author_id",
        F.get("authorships", F.col("_index"))["author"]["display_name"].alias("author_name"),
        F.col("raw_title").alias("title"), F.col("publication_year").alias("year"), "books_in_department",
    )
