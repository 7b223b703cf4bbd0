"""Mix document sources to flattened weights.

Source shares are raised to an exponent below one and scaled to sum to one.  The
exponent is found by bisection: the flattest mix that keeps to a repetition
limit, or the one with a wanted entropy.  The weights are then realised with
blocks of documents: each source's blocks are laid out in a new random order on
every pass until the source's token budget is reached.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citespark.session import materialize

BLOCKS = 256  # of each source; budgets are met to half a block
MAX_REPEATS = 1.5
_SECTIONS = 16


@dataclass
class Moments:
    """Sums over sources of share**exponent, and of that times its logarithm."""

    total: float
    log_total: float


def token_count(text) -> F.Column:
    """White-space separated words of a text column; 0 for null or blank."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0)).cast("bigint")


def _bisect(moments: Callable[[list[float]], list[Moments]], enough: Callable[[float, Moments], bool]) -> float:
    """The smallest exponent from 0 to 1 for which ``enough`` holds; it holds from some point on.

    Several midpoints are tried at once, so that each pass over the sources
    settles four bisection steps."""
    low, high = 0.0, 1.0
    if enough(0.0, moments([0.0])[0]):
        return 0.0
    for _ in range(6):
        tried = [low + (high - low) * i / _SECTIONS for i in range(1, _SECTIONS)]
        good = [e for e, m in zip(tried, moments(tried), strict=True) if enough(e, m)]
        high = good[0] if good else high
        low = max([low, *[e for e in tried if e < high]])
    return high


def source_weights(
    sources: DataFrame, max_repeats: float = MAX_REPEATS, entropy: float | None = None, budget: int | None = None
) -> tuple[DataFrame, float]:
    """``sources`` (source, tokens) with ``weight`` and ``wanted`` tokens, and the exponent.

    Without a ``budget`` (tokens of the whole mix) it is as large as it takes to
    read every source once.  No source is read more than ``max_repeats`` times.
    ``entropy`` (a share of the largest possible) asks for a less flat mix.
    """
    whole = sources.where("tokens > 0").agg(F.sum("tokens"), F.min("tokens"), F.max("tokens"), F.count("*")).first()
    tokens, least, most, n = whole
    if not n:
        return sources.withColumns({"weight": F.lit(0.0), "wanted": F.lit(0.0)}), 1.0
    shares = sources.where("tokens > 0").select((F.col("tokens") / tokens).alias("share"))

    def moments(exponents: list[float]) -> list[Moments]:
        powers = [F.pow("share", F.lit(e)) for e in exponents]
        sums = shares.agg(*[F.sum(x) for p in powers for x in (p, p * F.log(p))]).first()
        return [Moments(*sums[i : i + 2]) for i in range(0, len(sums), 2)]

    def size(exponent: float, m: Moments) -> float:
        return budget or tokens * (most / tokens) ** (1 - exponent) * m.total

    def repeats(exponent: float, m: Moments) -> float:
        return size(exponent, m) / tokens * (least / tokens) ** (exponent - 1) / m.total

    def even(m: Moments) -> float:
        return (math.log(m.total) - m.log_total / m.total) / math.log(n) if n > 1 else 1.0

    exponent = _bisect(moments, lambda e, m: repeats(e, m) <= max_repeats)
    if entropy is not None:
        exponent = max(exponent, _bisect(moments, lambda e, m: even(m) <= entropy))
    m = moments([exponent])[0]
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / tokens, F.lit(exponent)) / m.total).otherwise(0.0)
    wanted = F.least(F.lit(size(exponent, m)) * F.col("weight"), F.col("tokens") * max_repeats)
    return sources.withColumn("weight", weight).withColumn("wanted", wanted), exponent


def _block_of(seed: int) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")


def mix_schedule(docs: DataFrame, seed: int = 0, **limits) -> DataFrame:
    """The blocks of the mix: source, block, pass (from 0) and position.

    ``position`` runs from 0 to 1 over each source's share, so reading the mix in
    its order keeps the weights throughout.  ``limits`` are those of ``source_weights``.
    """
    blocks = materialize(
        docs.select(F.coalesce("source", F.lit("")).alias("source"), _block_of(seed).alias("block"), token_count("text").alias("tokens"))
        .groupBy("source", "block")
        .agg(F.sum("tokens").alias("tokens")),
        "mixing-blocks",
    )
    sources, _ = source_weights(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), **limits)
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("wanted") / F.greatest(F.col("all"), F.lit(1))).cast("int") - 1, F.lit(0)))
    laid_out = (
        blocks.join(sources.select("source", F.col("tokens").alias("all"), "wanted"), "source")
        .withColumn("pass", F.explode(passes))
        .withColumn("order", F.xxhash64(F.lit(seed), "source", "pass", "block"))
    )
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy("pass", "order")) - F.col("tokens")
    return (
        laid_out.withColumn("before", before)
        # A source that is read in full keeps all of its blocks, whatever rounding says.
        .where((F.col("before") + F.col("tokens") / 2 <= F.col("wanted")) | ((F.col("pass") == 0) & (F.col("wanted") >= F.col("all") * 0.999999)))
        .select("source", "block", "pass", (F.col("before") / F.greatest("wanted", F.lit(1))).alias("position"))
    )


def mix_sources(docs: DataFrame, seed: int = 0, **limits) -> DataFrame:
    """``docs`` as the mix has them: a row for each time a document is read.

    Adds ``mix_pass`` and ``mix_position`` (see ``mix_schedule``; sort by it to
    read the mix).  A null source is the source with the empty name.  Texts
    without words take no budget and follow their block.  Repeated rows count as
    often as they occur.
    """
    schedule = materialize(mix_schedule(docs, seed, **limits), "mixing-schedule")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("source", F.lit("")).alias("source"), _block_of(seed).alias("block"))
    marked = F.col("row").withField("mix_pass", F.col("pass")).withField("mix_position", F.col("position"))
    return rows.join(schedule, ["source", "block"]).select(marked.alias("row")).select("row.*")
