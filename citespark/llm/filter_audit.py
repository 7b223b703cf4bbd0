"""What each quality filter removes, alone and in every order of application.

Filters that overlap hide each other: whichever runs first gets the blame.  All
results here follow from one small table, the number of documents for each set of
filters they fail.  Removing documents is seen as a game between the filters; its
potential (Hart and Mas-Colell) is found by recursion over their coalitions, and a
filter's fair share of the removals, its Shapley value, is what the potential
loses without it.  Single steps of an order are differences between coalitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.session import materialize

COUNTS = ("docs", "good", "toxic")
DUPLICATE = "E"  # fails where an earlier document has the same text

_SPACE = "[ \\t-\\r]+"


def text_rules(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails each filter that looks at the text alone."""
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (a bit for each filter, A lowest) and how many documents, good and toxic ones have it.

    Every document of a text fails the same rules, so the first one of each text is
    counted apart and all others fail the duplicate filter: no text's copies are
    ever gathered or joined.
    """
    text = F.coalesce("text", F.lit(""))
    rules = text_rules(F.col("text"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(rules.values())), F.lit(0))
    plain = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    rated = plain.select("doc_id", "part", bits.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))
    labelled = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marks = [F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    rated = materialize(rated.join(labelled, "doc_id", "left").select("doc_id", "part", "failed", "digest", *marks), "audit-failures")

    group = ["part", "failed"]
    sums = [F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    everyone = rated.groupBy(*group).agg(*sums)
    firsts = rated.groupBy("digest").agg(F.min(F.struct("doc_id", *group, "good", "toxic")).alias("first"))
    firsts = firsts.select("first.*").groupBy(*group).agg(*sums)
    copies = firsts.select(*group, *[(-F.col(c)).alias(c) for c in COUNTS]).unionByName(everyone)
    copies = copies.withColumn("failed", F.col("failed") + (1 << len(rules)))
    return firsts.unionByName(copies).groupBy(*group).agg(*[F.sum(c).alias(c) for c in COUNTS])


def removed_by_coalition(counts: np.ndarray) -> np.ndarray:
    """Documents that fail any filter of each coalition, from the number for each exact set of failures."""
    sets = np.arange(len(counts))
    return np.where(sets[:, None] & sets, counts, 0).sum(axis=1)


def shapley_sums(removed: np.ndarray, n: int) -> list[int]:
    """Each filter's removals summed over all orders of ``n`` filters.

    The potential of a coalition of size k is kept times k!, which makes it whole:
    P(S) = (removed(S) + the potentials of S without each member) / k.
    """
    potential = [0] * (1 << n)
    for s in range(1, 1 << n):
        k = s.bit_count()
        potential[s] = factorial(k - 1) * int(removed[s]) + sum(potential[s ^ (1 << i)] for i in range(n) if s >> i & 1)
    whole = (1 << n) - 1
    return [potential[whole] - n * potential[whole ^ (1 << i)] for i in range(n)]


_FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
_AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in _FIGURES)
_ARROW = pa.schema(
    [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *[(name, pa.int64()) for name in _FIGURES]]
)


def _audit_part(part: str, failures: list[dict], filters: str) -> pa.RecordBatch:
    """All steps of all orders for one part, from its counts of each set of failures."""
    n = len(filters)
    exact = {name: np.zeros(1 << n, np.int64) for name in COUNTS}
    for row in failures:
        for name in COUNTS:
            exact[name][row["failed"]] = row[name]
    removed = {name: removed_by_coalition(values) for name, values in exact.items()}
    shares = shapley_sums(removed["docs"], n)
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            lost = {name: int(removed[name][after] - removed[name][before]) for name in COUNTS}
            rows.append({
                "part": part,
                "filter_order": "".join(filters[j] for j in order),
                "step": step,
                "kept": int(exact["docs"].sum() - removed["docs"][after]),
                "removed": lost["docs"],
                "redundant": int(removed["docs"][1 << i]) - lost["docs"],
                "unique_fails": int(exact["docs"][1 << i]),
                "good_lost": lost["good"],
                "toxic_lost": lost["toxic"],
                "shapley": shares[i],
            })
            before = after
    return pa.RecordBatch.from_pylist(rows, _ARROW)


def audit_orders(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every step of every order of ``filters`` (single letters, lowest bit first) in each part of ``counts``.

    ``kept`` and ``removed`` describe the step, ``redundant`` failures that an earlier
    step removed, ``unique_fails`` documents that fail no other filter; ``shapley`` is
    the filter's removals summed over all orders.
    """
    letters = "".join(filters)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _audit_part(row["part"], row["failures"], letters)

    per_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("failures"))
    return per_part.mapInArrow(audit, _AUDIT)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters over ``docs`` (doc_id, text, source), a part for each source.

    A: under 200 words; B: fewer than half of them distinct; C: over 2% capitals A-Z;
    D: any of # $ % & * |; E: the same text as a document with a smaller doc_id,
    removed or not.  ``labels`` (doc_id, quality, toxic) say which lost documents were
    good or toxic; repeated labels count as 1 if any is.

    Null texts count as empty and null sources as ''.  Of repeated rows one counts as
    the first; a null doc_id counts as smallest.  An empty table gives no rows.
    """
    return audit_orders(failure_counts(docs, labels), [*text_rules(F.lit("")), DUPLICATE])
