"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(labelled: DataFrame, label: str, rows: int, max_labels: int = 1000) -> DataFrame:
    """About ``rows`` rows of ``labelled`` at most, equally many of each label where it has that many.

    Rows are picked by a hash of ``doc_id``, so the same rows come back on every
    run.  Beyond ``max_labels`` labels the rarest are left out.  Without labelled rows
    the sample is empty.
    """
    sizes = labelled.groupBy(label).count().where(F.col(label).isNotNull()).orderBy(F.desc("count"), label).limit(max_labels)
    counts = {r[label]: r["count"] for r in sizes.collect()}
    if not counts:
        return labelled.limit(0)
    share = rows / len(counts)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, share / n)])
    return labelled.where(F.col(label).isNotNull() & (draw < wanted[F.col(label)]))
