"""Journals that the same works cite."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.functions.ranking import global_rank, top_n_per_group
from citespark.operators.citations import counted_edges
from citespark.session import materialize

BEST = "journal int, related int, works_both bigint, similarity double, rank int"


def related_journals(edges: DataFrame, by_title: DataFrame, n: int = 10) -> DataFrame:
    """For each cited journal, the ``n`` others most often cited together with it.

    Similarity is the number of works citing both over the number citing either.
    Pairs of journals far outnumber works, so pairs are not shuffled: journals are
    dealt into parts, and each part gets the list of journals of every work that cites
    one of its own, once.  It then counts and ranks the pairs of one journal at a time.
    Pairs of a journal that very many works cite are counted map-side instead.

    Journals are numbered in the order of ``issn_ls``, so that ties fall as they
    would by name.  What is broadcast is one row per journal.
    """
    names = materialize(by_title.select("issn_ls").where(F.col("issn_ls").isNotNull()).distinct(), "journal_titles")
    names = materialize(global_rank(names, [F.col("issn_ls").asc()], "journal"), "numbered_journals")
    members = names.select(F.explode(F.split("issn_ls", "; ")).alias("cited_issn_l"), "journal")
    cited = counted_edges(edges).join(F.broadcast(members), "cited_issn_l").select("citing_work_id", "journal")
    per_work = cited.repartition("citing_work_id").groupBy("citing_work_id").agg(F.collect_set("journal").alias("journals"))
    per_work = materialize(per_work.select("journals"), "journals_per_work")
    works = per_work.select(F.explode("journals").alias("journal")).groupBy("journal").agg(F.count(F.lit(1)).alias("_works"))
    works = materialize(works, "works_per_journal")

    spark = edges.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = works.toPandas()
    citing = np.zeros(counts["journal"].max() + 1 if len(counts) else 0, "int64")
    citing[counts["journal"]] = counts["_works"]
    busiest = np.flatnonzero(citing > citing.sum() / parts).tolist()  # fewer than parts
    common = F.array(*map(F.lit, busiest)).cast("array<int>")
    several = per_work.where(F.size("journals") > 1)

    own_parts = F.array_distinct(F.transform(F.array_except("journals", common), lambda j: j % parts))
    dealt = several.select("journals", F.explode(own_parts).alias("_part")).repartition(parts, "_part")
    shared = spark.sparkContext.broadcast(citing)

    def rank_part(key: tuple[pa.Scalar, ...], lists: pa.Table) -> pa.Table:
        return most_similar(lists["journals"].combine_chunks(), key[0].as_py(), parts, busiest, shared.value, n)

    rare = dealt.groupBy("_part").applyInArrow(rank_part, BEST)

    frequent = several.select("journals", F.explode(F.array_intersect("journals", common)).alias("journal"))
    pairs = frequent.select("journal", F.explode("journals").alias("related")).where(F.col("related") != F.col("journal"))
    both = pairs.groupBy("journal", "related").agg(F.count(F.lit(1)).alias("works_both"))
    others = works.select(F.col("journal").alias("related"), F.col("_works").alias("_related_works"))
    either = F.col("_works") + F.col("_related_works") - F.col("works_both")
    scored = both.join(F.broadcast(works), "journal").join(F.broadcast(others), "related").select(
        "journal", "related", "works_both", (F.col("works_both") / either).alias("similarity")
    )
    ranked = top_n_per_group(scored, ["journal"], [F.col("similarity").desc(), F.col("related").asc()], n)

    related = names.select(F.col("journal").alias("related"), F.col("issn_ls").alias("related_issn_ls"))
    return rare.unionByName(ranked).join(names, "journal").join(related, "related").select(
        "issn_ls", F.col("rank").cast("int"), "related_issn_ls", "works_both", "similarity"
    )


def most_similar(lists: pa.Array, part: int, parts: int, left_out: list[int], citing: np.ndarray, n: int) -> pa.Table:
    """The ``n`` journals most similar to each journal of one part, as rows of ``BEST``.

    ``lists`` holds the journals of every work that cites one of the part, ``citing``
    the number of works that cite each journal."""
    journals = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy().astype("int64")
    starts = np.cumsum(lengths) - lengths
    at = np.flatnonzero((journals % parts == part) & ~np.isin(journals, left_out))
    at = at[np.argsort(journals[at], kind="stable")]
    rows = np.searchsorted(starts, at, "right") - 1
    own, first = np.unique(journals[at], return_index=True)
    best = []
    for journal, works in zip(own, np.split(rows, first[1:]), strict=True):
        size = lengths[works]
        places = np.repeat(starts[works] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        related, both = np.unique(journals[places], return_counts=True)
        related, both = related[related != journal], both[related != journal]
        similarity = both / (citing[journal] + citing[related] - both)
        top = np.lexsort((related, -similarity))[:n]
        best.append((np.full(len(top), journal), related[top], both[top], similarity[top], np.arange(1, len(top) + 1)))
    types = {"journal": pa.int32(), "related": pa.int32(), "works_both": pa.int64(), "similarity": pa.float64(), "rank": pa.int32()}
    columns = [np.concatenate(c) for c in zip(*best, strict=True)]
    return pa.table({name: pa.array(c).cast(t) for (name, t), c in zip(types.items(), columns, strict=True)})
