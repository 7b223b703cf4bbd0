"""Draw the documents that look most like a target collection.

Words are hashed to buckets.  A bucket's gain is the logarithm of how much more
often it occurs in the target texts than in the documents; a document's weight
is the mean gain of its words.  Adding Gumbel noise to the weights and taking the
highest scores draws documents without replacement, in proportion to the
exponential of their weights.

The lowest score that is still drawn is found by weighted medians of medians:
every partition names the median of the keys it has left, weighted by how many
those are, so each step rules out at least a quarter of them.  Only the drawn
documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.functions.ranking import global_rank
from citespark.llm.words import IS_WORD, LOWER
from citespark.session import materialize

BUCKETS = 10_000
SCALE = 1000  # gains, weights and scores are whole thousandths
SORT_BELOW = 10_000  # keys left that are sorted rather than split again

_KNOWN_WORDS = 200_000  # buckets remembered in a task
_SPACED = bytes(LOWER[b] if IS_WORD[b] else 32 for b in range(256))
_KEY = ("below", "id")


class _WordBuckets(dict):
    """The bucket of each word, as asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        bucket = self[word] = crc32(word) % BUCKETS
        return bucket

    def of(self, text: bytes | None) -> np.ndarray:
        """The buckets of a text's words: runs of ASCII letters, digits and other characters, A-Z as a-z."""
        words = (text or b"").translate(_SPACED).split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _texts(column: pa.Array) -> Iterator[bytes | None]:
    return (value.as_py() for value in column.cast(pa.large_binary()))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all ``texts`` (column text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = _WordBuckets(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in _texts(batch["text"]):
                total += np.bincount(buckets.of(text), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # one row a bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The smoothed log ratio of target to source frequency of every bucket, in whole thousandths."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1) * all_source / ((s + 1) * all_target) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(SCALE * math.log(r)) for r in ratios], np.int64)


def _weights(gains: np.ndarray):
    def weigh(texts: pa.Array) -> pa.Array:
        buckets, sizes, weights = _WordBuckets(), [], []
        for text in _texts(texts):
            found = buckets.of(text)
            sizes.append(len(found))
            weights.append(int(gains[found].sum()) // max(len(found), 1))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())], ["n_features", "weight"])

    return F.arrow_udf(weigh, "n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Noise in whole thousandths that depends on the seed and doc_id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def _median(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if keys is None or not keys.num_rows:
        return
    below, ids = (keys[name].to_numpy() for name in _KEY)
    middle = np.lexsort((ids, below))[(len(below) - 1) // 2]
    columns = [below[middle : middle + 1], ids[middle : middle + 1], np.array([len(below)])]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*_KEY, "size"])


def kth_key(keys: DataFrame, k: int, sort_below: int = SORT_BELOW) -> tuple[int, int]:
    """The ``k``-th smallest (from 1) of the pairs (below, id) in ``keys``, which holds at least ``k``.

    A partition's keys must fit its task; the driver sees one median a partition.
    """
    size = keys.count()
    while size > sort_below:
        medians = sorted(map(tuple, keys.mapInArrow(_median, "below long, id long, size long").collect()))
        reached = np.cumsum([m[2] for m in medians])
        pivot = medians[int(np.searchsorted(reached, reached[-1] / 2))][:2]
        key, at = F.struct(*_KEY), F.struct(*[F.lit(x).cast("long").alias(name) for x, name in zip(pivot, _KEY, strict=True)])
        less, same = keys.agg(F.count_if(key < at), F.count_if(key == at)).first()
        if less < k <= less + same:
            return pivot
        if k <= less:
            keys, size = keys.where(key < at), less
        else:
            keys, size, k = keys.where(key > at), size - less - same, k - less - same
        keys = materialize(keys, "resampling-keys")
    return sorted(map(tuple, keys.select(*_KEY).collect()))[k - 1]


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, sort_below: int = SORT_BELOW
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred
    (rounded down) are drawn and ranked from 1 by falling score, ties by smaller doc_id;
    ``rank`` is null for all others.  Join the drawn ones on doc_id to get their texts.

    A text that is null, empty or without a word has weight 0.  Rows without doc_id
    share one noise value and come last among ties.  Repeated rows are drawn apart;
    where only some of them fit, any are.  Without target texts, rare words weigh
    more.  Other columns of ``docs`` are not read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", _weights(gains)("text").alias("found")).select("doc_id", "found.*")
    scored = materialize(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed)), "resampling-scores")
    last = F.lit((1 << 63) - 1)
    keyed = scored.withColumn("below", -F.col("score")).withColumn("id", F.coalesce(F.col("doc_id").cast("long"), last))
    fit = F.col("n_features") >= min_words
    wanted = percent * scored.where(fit).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    none = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, none)
    cutoff = kth_key(keyed.where(fit).select(*_KEY), wanted, sort_below)
    drawn = fit & (F.struct(*_KEY) <= F.struct(*[F.lit(x).cast("long").alias(name) for x, name in zip(cutoff, _KEY, strict=True)]))
    ranked = global_rank(keyed.where(drawn), [F.col(name) for name in _KEY], rank_type="long")
    ranked = ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    return keyed.where(~drawn).select(*columns, none).unionByName(ranked)
