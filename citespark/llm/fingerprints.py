"""Document fingerprints from the improbable parts of a text.

Every 16-byte window is rated by the information of its bytes given the bytes
before them; windows rarer than all others close by are the features.  They
survive edits elsewhere in the text.  Features go into a chain of Bloom filters
with a bounded number in each, and two fingerprints are compared by the bits
they share against what chance gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.words import mix, range_hashes

WINDOW = 16  # bytes of a feature
NEIGHBOURS = 16  # windows on each side that a feature must be rarer than
FILTER_BYTES = 256
FILTER_FEATURES = 160
BITS = 5  # set for each feature
CONTEXT = 64  # bytes that tell how surprising the next is

_BITS = FILTER_BYTES * 8
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def rare_windows(data: bytes) -> np.ndarray:
    """Hashes of the windows of ``data`` that are rarer than their neighbours, in text order.

    A byte carries as much information as it is rare among the ``CONTEXT`` bytes
    before it.  Shorter data than a window is one feature; empty data has none."""
    raw = np.frombuffer(data, np.uint8)
    if len(raw) <= WINDOW:
        return range_hashes(_BYTE_VALUES[raw], np.array([0]), np.array([len(raw)])) if len(raw) else np.empty(0, np.uint64)
    seen = np.zeros(len(raw), np.uint8)
    for lag in range(1, min(CONTEXT, len(raw))):
        seen[lag:] += raw[lag:] == raw[:-lag]
    information = np.log2(CONTEXT / (1.0 + np.arange(256))).astype(np.float32)[seen]
    total = np.concatenate([[0], np.cumsum(information, dtype=np.float64)])
    starts = np.arange(len(raw) - WINDOW + 1)
    hashes = range_hashes(_BYTE_VALUES[raw], starts, starts + WINDOW)
    # Coarse steps of rarity, ties told apart by hash: the same window ranks alike everywhere.
    steps = ((total[WINDOW:] - total[:-WINDOW]) * 4).astype(np.uint64)
    rank = (steps << np.uint64(48)) | (hashes >> np.uint64(16))
    best, reach = np.pad(rank, NEIGHBOURS), 1
    width = 2 * NEIGHBOURS + 1
    while reach < width:
        step = min(reach, width - reach)
        best = np.maximum(best[:-step], best[step:])
        reach += step
    return hashes[rank == best]


def fingerprint(data: bytes) -> np.ndarray:
    """The chained Bloom filters of a text, a row of bits each."""
    features = rare_windows(data)
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    filters = np.zeros((max(1, -(-len(features) // FILTER_FEATURES)), _BITS), bool)
    row = np.arange(len(features)) // FILTER_FEATURES
    for k in range(BITS):
        filters[row, (features >> np.uint64(11 * k)) % np.uint64(_BITS)] = True
    return filters


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 (no more bits in common than by chance) to 1 (all bits of the smaller).

    Each filter of the shorter chain is compared with its best match in the
    other; two texts without features are alike."""
    if len(a) > len(b) or (len(a) == len(b) and a.sum() > b.sum()):
        a, b = b, a
    size_a, size_b = a.sum(axis=1, dtype=np.float32), b.sum(axis=1, dtype=np.float32)
    if not size_a.any() or not size_b.any():
        return float(not size_a.any() and not size_b.any())
    common = a.astype(np.float32) @ b.astype(np.float32).T
    least = np.minimum(size_a[:, None], size_b[None, :])
    chance = size_a[:, None] * size_b[None, :] / _BITS
    scores = np.clip((common - chance) / np.maximum(least - chance, 1e-6), 0, 1)
    return float((scores.max(axis=1) * size_a).sum() / size_a.sum())


def encoded(filters: np.ndarray) -> str:
    return base64.b64encode(np.packbits(filters).tobytes()).decode()


RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)
RESULT_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id and text in partitions of consecutive ids, sorted, with the row that
    follows each partition's last (``after`` true) at its end.

    The texts are shuffled once.  The bounds of the partitions are quantiles of
    doc_id, as many as there are shuffle partitions.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.select("doc_id").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)
    cuts = np.unique(np.array(cuts, np.int64))

    @F.arrow_udf("int")
    def part_of(doc_id: pa.Array) -> pa.Array:
        known = np.searchsorted(cuts, doc_id.fill_null(0).to_numpy(), side="right") + 1
        return pa.array(np.where(doc_id.is_valid().to_numpy(zero_copy_only=False), known, 0), pa.int32())

    first_ids = docs.select("doc_id", part_of("doc_id").alias("part")).groupBy("part").agg(F.min("doc_id").alias("first"))
    firsts = sorted((r["part"], r["first"]) for r in first_ids.collect())
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    known = {k: v for k, v in before.items() if k is not None}
    sent_back = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.col("doc_id")] if known else F.lit(None)
    if None in before:
        sent_back = F.when(F.col("doc_id").isNull(), F.lit(before[None])).otherwise(sent_back)
    copies = F.array(
        F.struct(F.col("part"), F.lit(False).alias("after")), F.struct(sent_back.cast("int").alias("part"), F.lit(True).alias("after"))
    )
    placed = docs.withColumn("part", part_of("doc_id")).withColumn("copy", F.explode(F.filter(copies, lambda c: c["part"].isNotNull())))
    return (
        placed.select("copy.part", "copy.after", "doc_id", "text")
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", "after", "doc_id", "text")
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the order of ``with_next``: each is finished when its next arrives."""
    held = None
    for batch in batches:
        rows = []
        for part, after, doc_id, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if held and held[0] == part:
                _, previous_id, previous, own = held
                size = len(previous)
                cut = size // 4
                edited = (previous[: size - cut] + text[:cut]).encode()
                here, changed = fingerprint(text.encode()) if text != previous else own, fingerprint(edited)
                sha256 = hashlib.sha256(edited).hexdigest()
                near = likeness(own, changed), likeness(own, here)
                rows.append((previous_id, size, sha256, encoded(own), encoded(changed), *near))
                held = None if after else (part, doc_id, text, here)
            else:
                held = None if after else (part, doc_id, text, fingerprint(text.encode()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), RESULT_TYPES, strict=True)],
                [c.split()[0] for c in RESULT.split(", ")],
            )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited one, and how alike they are.

    The edited text has its last quarter (rounded down, in code points) replaced
    by the first as many code points of the next document by doc_id, or all of
    it if it is shorter; the first document follows the last.  Returns doc_id,
    n_chars, edited_sha256 (UTF-8), fingerprint, edited_fingerprint, and the
    likeness, 0 to 1, to the edited text (near_edited) and to the next document
    (near_next).  A null text counts as empty; null ids come first; rows of equal
    id are ordered by text; a single document follows itself.
    """
    return with_next(docs).mapInArrow(_compare, RESULT)
