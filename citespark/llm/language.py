"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character trigrams, weighted by log frequency and
inverse document frequency and scaled to length one.  Each language is
described by a few centroids of its labelled texts, since one average does not
fit prose, headlines and mixed pages alike.  The nearest centroid by cosine
names the language; a text far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.sampling import balanced_sample
from citespark.llm.words import text_slices

DIMENSIONS = 4096
CHUNK_ROWS = 256  # texts whose counts are held together
SAMPLE_ROWS = 6000  # labelled texts fitted on, shared out evenly among the languages
CENTROIDS = 6  # per language at most
LEAST_SHARE = 0.03  # of a language's texts that a centroid stands for; fewer are strays, often in another language
REJECT_SHARE = 0.5  # of the similarity that nearly all labelled texts of like length reach
UNKNOWN = "und"

_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


@dataclass
class LanguageModel:
    languages: np.ndarray  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray  # least similarity accepted, by binary logarithm of the text's length


def trigram_counts(texts: list[bytes | None]) -> np.ndarray:
    """Hashed trigram counts of lower-cased UTF-8 texts, a row each; digits and signs count as spaces."""
    texts = [t or b"" for t in texts]
    raw = np.frombuffer(b"".join([b" " + t + b"  " for t in texts]).translate(_LETTERS), np.uint8).astype(np.uint32)
    lengths = np.array([len(t) + 3 for t in texts])
    code = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA6B) + raw[2:] * np.uint32(0xC2B2AE35)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * DIMENSIONS, lengths)[:-2]
    blank = (raw[:-2] == 32) & (raw[1:-1] == 32)
    counts = np.bincount((row + code)[~blank], minlength=len(texts) * DIMENSIONS)
    return counts.reshape(len(texts), DIMENSIONS).astype(np.float32)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts, dtype=np.float32)
    vectors *= idf
    vectors /= np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]
    return vectors


def _length_bands(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(0, 23)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from vectors far apart, so strays form clusters of their own, which are left out."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-9), centres)
    members = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[members >= LEAST_SHARE * len(vectors)]


def _lowered_chunks(column: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    for first, part in text_slices(column, CHUNK_ROWS):
        yield first, pc.utf8_lower(part.cast(pa.large_string())).cast(pa.large_binary()).to_pylist()


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on at most about ``SAMPLE_ROWS`` rows with a doc_id, a text and a lang.

    Rows are picked by a hash of doc_id, equally many of each language where it
    has that many; rows without text or lang are left out.  With no row left, every
    text will be rejected.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sample = balanced_sample(labelled, "lang", SAMPLE_ROWS)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _lowered_chunks(batch["text"]):
                rows = [row.astype(np.uint8) for row in np.minimum(trigram_counts(texts), 255)]
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].slice(first, len(texts)), pa.array([row.tobytes() for row in rows], pa.binary())],
                    ["lang", "counts"],
                )

    fitted = sample.mapInArrow(vectors, "lang string, counts binary").limit(2 * SAMPLE_ROWS).toArrow()
    if not fitted.num_rows:
        return LanguageModel(np.array([UNKNOWN]), np.zeros((1, DIMENSIONS)), np.ones(DIMENSIONS), np.full(24, np.inf))
    lang = np.array(fitted["lang"].to_pylist())
    counts = np.empty((fitted.num_rows, DIMENSIONS), np.uint8)
    for i, row in enumerate(fitted["counts"]):  # one at a time: each value taken from the table is a copy
        counts[i] = np.frombuffer(row.as_buffer(), np.uint8)
    del fitted
    idf = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + np.float32(0.05)
    # Vectors take twice the memory of their counts, so only those of one language or block exist at a time.
    found = {name: _clusters(unit_vectors(counts[lang == name], idf), CENTROIDS) for name in sorted(set(lang.tolist()))}
    centroids = np.concatenate(list(found.values()))
    blocks = [counts[i : i + 512] for i in range(0, len(counts), 512)]
    best = np.concatenate([(unit_vectors(b, idf) @ centroids.T).max(axis=1) for b in blocks])
    bands = _length_bands(counts)
    known = [b for b in range(24) if (bands == b).sum() >= 5]
    lows = [np.quantile(best[bands == b], 0.01) for b in known] or [0.0]
    # Likeness grows with length; a longer band with a lower floor owes it to a few strays.
    floors = REJECT_SHARE * np.maximum.accumulate(np.interp(np.arange(24), known or [0], lows))
    return LanguageModel(np.repeat(list(found), [len(c) for c in found.values()]), centroids, idf, floors)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct ``language``: ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text that is null or has no letter gets ``und`` and score 0, and is
    rejected; so is one that resembles no language, whose nearest is still named.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(text: pa.Array) -> pa.Array:
        fitted = shared.value
        names, scores, rejected = [], [], []
        for _, texts in _lowered_chunks(text):
            counts = trigram_counts(texts)
            near = unit_vectors(counts, fitted.idf) @ fitted.centroids.T
            best = near.max(axis=1).clip(0, 1)
            letters = np.array([bool(t) and any(c.isalpha() for c in t.decode()) for t in texts], bool)
            names += np.where(letters, fitted.languages[near.argmax(axis=1)], UNKNOWN).tolist()
            scores += np.where(letters, best, 0.0).tolist()
            rejected += (~letters | (best < fitted.floors[_length_bands(counts)])).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang_pred", "score", "rejected"],
        )

    udf = F.arrow_udf(identify, "lang_pred string, score double, rejected boolean")
    return docs.select(F.struct("*").alias("row"), udf("text").alias("language")).select(
        F.col("row").withField("language", F.col("language")).alias("row")
    ).select("row.*")
