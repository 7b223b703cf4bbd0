"""Keeping the landed tables current: freshness, pending lookups, refresh merges, alias chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.functions.columns import clean_text, trimmed
from citespark.functions.ranking import latest_per_key
from citespark.session import materialize


def data_freshness(datasets: dict[str, DataFrame]) -> DataFrame:
    """Latest retrieval time and distinct record ids of each dataset, one row each."""
    parts = [
        df.agg(F.max("retrieved_at").alias("retrieved_at"), F.count_distinct("id").alias("records")).select(
            F.lit(name).alias("dataset"), "retrieved_at", "records"
        )
        for name, df in datasets.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pending_source_issns(works: DataFrame, cited_works: DataFrame, journal_sources: DataFrame) -> DataFrame:
    """ISSN-Ls in use without a journal record: the keys a metadata refresh must fetch.

    Each side is counted per ISSN-L before it meets the known ones, so a journal
    that holds a third of all records is one row in the joins.
    """
    known = journal_sources.select(trimmed("issn_l").alias("issn_l")).where(F.col("issn_l").isNotNull()).distinct()

    def usage(df: DataFrame, issn: str, name: str) -> DataFrame:
        pairs = df.select(trimmed(issn).alias("issn_l"), F.col("id")).where(F.col("issn_l").isNotNull())
        return pairs.groupBy("issn_l").agg(F.count_distinct("id").alias(name)).join(known, "issn_l", "left_anti")

    w = usage(works, "primary_location.source.issn_l", "used_by_works")
    c = usage(cited_works, "issn_l", "used_by_cited")
    return w.join(c, "issn_l", "full").select(
        "issn_l",
        F.coalesce(F.col("used_by_works"), F.lit(0)).alias("used_by_works"),
        F.coalesce(F.col("used_by_cited"), F.lit(0)).alias("used_by_cited"),
    )


def merge_refresh(existing: DataFrame, batch: DataFrame, key: str = "work_id", order: str = "retrieved_at") -> DataFrame:
    """Upsert a new batch into an existing table by ``key``, keeping the later record.

    ``updated`` marks keys the batch carried.  Merging the same batch again
    gives the same table: the later record already is the one kept.
    """
    base = latest_per_key(existing, key).withColumn("_from_batch", F.lit(False))
    incoming = latest_per_key(batch, key).withColumn("_from_batch", F.lit(True))
    touched = incoming.select(key).withColumn("updated", F.lit(True))
    merged = latest_per_key(base.unionByName(incoming), key).drop("_from_batch")
    return merged.join(touched, key, "left").withColumn("updated", F.coalesce(F.col("updated"), F.lit(False)))


def alias_edges(aliases: DataFrame) -> DataFrame:
    """Trimmed alias -> canonical edges without blanks or self-edges, one target per alias (the smallest)."""
    e = aliases.select(clean_text("source_publisher").alias("src"), clean_text("canonical_publisher").alias("dst"))
    e = e.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.groupBy("src").agg(F.min("dst").alias("dst"))


def _cycle_names(edges: DataFrame) -> DataFrame:
    """The smallest name on each cycle of a graph with one edge per ``src``, in column ``name``.

    Jumps double in length each round and carry the smallest name they pass.
    After as many steps as there are edges, only walks into a cycle still go on,
    and from where they stand one more jump passes the whole cycle."""
    jumps = edges.withColumn("least", F.col("dst"))
    for _ in range(edges.count().bit_length()):
        onward = jumps.select(F.col("src").alias("dst"), F.col("dst").alias("to"), F.col("least").alias("then"))
        jumps = jumps.join(onward, "dst", "left").select(
            "src", F.coalesce("to", "dst").alias("dst"), F.least("least", "then").alias("least")
        )
        jumps = materialize(jumps, "alias-cycles")
    return jumps.join(jumps.select(F.col("src").alias("dst"), F.col("least").alias("name")), "dst").select("name").distinct()


def publisher_alias_closure(aliases: DataFrame, journal_sources: DataFrame) -> DataFrame:
    """Every publisher name with the name its alias chain ends at and the hops to get there.

    A cycle of aliases ends at its smallest name.  Chains are followed by jumps
    that double in length each round, so the longest takes few rounds.  Names
    that are not alias sources map to themselves with 0 hops.
    """
    edges = materialize(alias_edges(aliases), "alias-edges")
    ends = materialize(_cycle_names(edges), "alias-cycle-ends")
    chains = edges.join(ends, F.col("src") == F.col("name"), "left_anti").withColumn("hops", F.lit(1))
    while True:
        chains = materialize(chains, "alias-chains")
        onward = chains.select(F.col("src").alias("dst"), F.col("dst").alias("to"), F.col("hops").alias("more"))
        longer = chains.join(onward, "dst", "left")
        if longer.where(F.col("to").isNotNull()).isEmpty():
            break
        chains = longer.select("src", F.coalesce("to", "dst").alias("dst"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"))
    resolved = chains.select(F.col("src").alias("publisher"), F.col("dst").alias("canonical"), F.col("hops").cast("int").alias("hops"))
    names = journal_sources.select(clean_text("host_organization_name").alias("publisher")).where(F.col("publisher").isNotNull())
    own = names.union(ends).distinct().join(resolved.select("publisher"), "publisher", "left_anti")
    return resolved.unionByName(own.select("publisher", F.col("publisher").alias("canonical"), F.lit(0).alias("hops")))


def refresh_change_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Journals whose works or citations made differ between two journal summaries.

    A journal absent from one counts 0 there; the name is the later summary's
    where it has the journal.
    """
    def side(summary: DataFrame, suffix: str) -> DataFrame:
        return summary.select(
            "issn_l",
            F.lit(True).alias(f"in_{suffix}"),
            F.col("source_name").alias(f"name_{suffix}"),
            F.col("works_total").alias(f"works_{suffix}"),
            F.col("citations_total").alias(f"citations_{suffix}"),
        )

    both = side(before, "before").join(side(after, "after"), "issn_l", "full")
    counters = ("works_before", "works_after", "citations_before", "citations_after")
    name = F.when(F.col("in_after"), F.col("name_after")).otherwise(F.col("name_before"))
    rows = both.select("issn_l", name.alias("source_name"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counters])
    return rows.where("works_before != works_after or citations_before != citations_after")
