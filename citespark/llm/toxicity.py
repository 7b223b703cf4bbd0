"""Toxicity of texts by how well toxic and ordinary language compress them.

Zstandard dictionaries are made from labelled texts: one of ordinary language,
and others that also hold the words typical of toxic texts, as many as these
words fill.  Each word of a text is compressed with all, inside a fixed frame that
every dictionary knows (zstandard finds no match in the last bytes of its input,
and stores very short input as it is).  A word that a toxic dictionary shortens by
a large part of its length is a hit; a logistic curve fitted on further labelled texts turns the
hits of a text into a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.sampling import balanced_sample
from citespark.llm.words import text_chunks
from citespark.session import materialize

SAMPLE_ROWS = 12000  # labelled texts fitted on, half of each label where there are that many
SIGNIFICANT = 15.13  # log-likelihood ratio of a word that sets toxic texts apart; chance gives one in 10,000 as much
DICTIONARY_WORDS = 400  # typical words in one dictionary
COMMON_WORDS = 150
LEVEL = 6
SHARES = (0.5, 0.6, 0.7)  # of a word's bytes saved that make a hit; the best on labelled texts is used
WORD_CACHE = 500_000

_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_SPELLED_BYTES = 10
_SHIFTS = [bytes((b + 53 * k) % 256 for b in range(256)) for k in range(_SPELLED_BYTES)]
_NOT_LETTERS = r"[\x00-\x60\x7B-\x7F]+"


@dataclass
class ToxicityModel:
    common: bytes
    typical: tuple[bytes, ...]
    share: int  # index into SHARES
    weights: np.ndarray


def _spelled(word: bytes) -> bytes:
    """A word of under eight bytes is followed by copies in other bytes; alone it is too
    short for zstandard to match, or to save much by it."""
    if len(word) > 7:
        return word
    return b"".join(word.translate(_SHIFTS[k]) for k in range(-(-_SPELLED_BYTES // len(word))))


class WordHits(dict):
    """For each word, how many of ``SHARES`` its best saving with a toxic dictionary reaches."""

    def __init__(self, common: bytes, typical: tuple[bytes, ...]):
        super().__init__()
        self.frame = common[-64:], b" " + common[-64:-40]
        self.ordinary, *self.toxic = (
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_checksum=False,
                write_dict_id=False,
            ).compress
            for words in (common, *(part + common for part in typical))
        )

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        spelled = _spelled(word)
        window = spelled.join(self.frame)
        least = min((len(toxic(window)) for toxic in self.toxic), default=len(window) + 99)
        saved = (len(self.ordinary(window)) - least) / len(spelled)
        hits = self[word] = sum(saved >= share for share in SHARES)
        return hits


_hits: dict[tuple[bytes, tuple[bytes, ...]], WordHits] = {}


def _count_hits(common: bytes, typical: tuple[bytes, ...]):
    def count(text: pa.Array) -> pa.Array:
        hits = _hits.get((common, typical))
        if hits is None:
            _hits.clear()
            hits = _hits[common, typical] = WordHits(common, typical)
        rows = []
        for _, texts in text_chunks(pc.utf8_lower(text.cast(pa.large_string()))):
            for value in texts:
                words = (value or b"").translate(_LETTERS).split()
                reached = [h for h in map(hits.__getitem__, words) if h]
                rows.append([len(words), *[sum(h > i for h in reached) for i in range(len(SHARES))]])
        return pa.array(rows, pa.list_(pa.int64()))

    return F.arrow_udf(count, "array<bigint>")


def _features(counts: np.ndarray, share: int) -> np.ndarray:
    words, hits = counts[:, 0].astype(float), counts[:, 1 + share].astype(float)
    return np.stack([np.ones(len(words)), np.log1p(hits), hits / np.sqrt(words + 1), 10 * hits / (words + 10)], axis=1)


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[np.ndarray, float]:
    """Weights by Newton's method, and the mean log loss."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-6, 1 - 1e-6)
    return w, float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())


def _typical_words(words: DataFrame, texts: dict[int, int]) -> tuple[bytes, tuple[bytes, ...]]:
    """Common words, and all that are significantly more frequent in toxic texts (by
    log-likelihood ratio), each text counted once; the most telling stand last."""
    toxic, other = F.col("toxic_texts"), F.col("other_texts")
    share = (toxic + other) / float(sum(texts.values()))
    surprise = toxic * F.log(toxic / texts[1] / share) + F.when(other > 0, other * F.log(other / texts[0] / share)).otherwise(0)
    common = words.orderBy(F.desc(toxic + other), "word").limit(COMMON_WORDS).collect()
    typical = (
        words.where((toxic / texts[1] > other / texts[0]) & (2 * surprise >= SIGNIFICANT))
        .orderBy(F.desc(surprise), "word")
        .collect()
    )
    filler = b" the quick brown fox jumps over the lazy dog while seven wizards vex the jovial monk "
    common = [r["word"].encode() for r in reversed(common)]
    typical = [_spelled(r["word"].encode()) for r in typical]
    parts = [typical[i : i + DICTIONARY_WORDS][::-1] for i in range(0, len(typical), DICTIONARY_WORDS)]
    return filler + b" ".join([*common, b""]), tuple(b" ".join([b"", *part, b""]) for part in parts)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of at most about ``SAMPLE_ROWS`` ``labels`` (doc_id, toxic 0 or 1).

    The labels are sampled before they meet the texts, so they are few enough to
    broadcast and no text is shuffled.  Words are learned from two thirds of the
    sample, the score from the rest.  Without labels no text is toxic.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    picked = balanced_sample(labels, "toxic", SAMPLE_ROWS).limit(2 * SAMPLE_ROWS)
    texts_of = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = materialize(texts_of.join(F.broadcast(picked), "doc_id"), "toxicity-sample")
    first = F.pmod(F.xxhash64(F.lit("words"), "doc_id"), F.lit(3)) < 2
    learned = sample.where(first).select("text", "toxic").distinct()
    texts = {0: 1, 1: 1} | {r["toxic"]: r["count"] for r in learned.groupBy("toxic").count().collect()}
    words = (
        learned.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), _NOT_LETTERS))).alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic_texts"), F.sum(1 - F.col("toxic")).alias("other_texts"))
    )
    common, typical = _typical_words(words, texts)
    scored = sample.where(~first).select(_count_hits(common, typical)("text").alias("counts"), "toxic").collect()
    counts, toxic = np.array([r["counts"] for r in scored]), np.array([r["toxic"] for r in scored], float)
    if len(counts) == 0:
        return ToxicityModel(common, typical, 1, np.array([-1.0, 1.0, 0.0, 0.0]))
    # The sample is balanced; the true share of toxic texts sets the level of the score.
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    odds = (sizes.get(1, 1) / sizes.get(0, 1)) / (max(toxic.sum(), 1) / max((1 - toxic).sum(), 1))
    fits = [_fit_logistic(_features(counts, i), toxic) for i in range(len(SHARES))]
    best = min(range(len(fits)), key=lambda i: fits[i][1])
    weights = fits[best][0].copy()
    weights[0] += np.log(odds)
    return ToxicityModel(common, typical, best, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1: how likely a reader would call the text toxic.

    Null and empty texts get the score of a text without hits.
    """
    counts = F.col("_counts")
    words, hits = counts[0].cast("double"), counts[1 + model.share].cast("double")
    terms = [F.lit(1.0), F.log1p(hits), hits / F.sqrt(words + 1), 10 * hits / (words + 10)]
    logit = sum(float(w) * t for w, t in zip(model.weights, terms, strict=True))
    rows = docs.select(F.struct("*").alias("row"), _count_hits(model.common, model.typical)("text").alias("_counts"))
    return rows.select(F.col("row").withField("toxicity", 1 / (1 + F.exp(-logit))).alias("row")).select("row.*")
