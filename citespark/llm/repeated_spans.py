"""Remove passages that an earlier document already holds.

Sentences are cut further where they are long, at words that stand out by their
hash, so a passage is cut alike wherever it stands, in the middle of a sentence
or in text without any marks.  Every run of consecutive pieces that is just long
enough is hashed.  Hashes are counted over the whole corpus; a run that an earlier
document (by doc_id), or an earlier place of the same document, also holds has its
pieces removed.

A piece starts at least at every ``REACH``-th word, and pieces can differ only that
near the ends of a passage, so every shared passage of ``MIN_WORDS + 4 * REACH - 3``
words (51) or more holds such a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.words import Words, hashed_words, range_hashes, text_chunks
from citespark.session import materialize

MIN_WORDS = 38
REACH = 4
_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


@dataclass
class Spans:
    """Runs of pieces of several texts, in text order: hash, first and end piece.
    ``first_words`` has the first word of each piece (and an end), ``sentences`` the
    number of its sentence, ``bounds`` the first run and ``piece_bounds`` the first piece of each text."""

    words: Words
    first_words: np.ndarray
    sentences: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    piece_bounds: np.ndarray


def _piece_starts(words: Words, sentence_starts: np.ndarray) -> np.ndarray:
    """First words of sentences, and the word of least hash among any ``REACH`` words without one."""
    weights = (words.hashes >> np.uint64(1)) + np.uint64(1)
    weights[sentence_starts] = 0
    if len(weights) < REACH:
        return sentence_starts
    windows = np.lib.stride_tricks.sliding_window_view(weights, REACH)
    least = np.arange(REACH - 1, len(weights)) - windows[:, ::-1].argmin(axis=1)
    return np.union1d(sentence_starts, least)


def sentence_spans(texts: list[bytes | None], min_words: int = MIN_WORDS) -> Spans:
    """The shortest run of at least ``min_words`` words from each piece on, and up to each sentence's end.

    Full stops, exclamation and question marks and line feeds end a sentence."""
    words = hashed_words(texts)
    ended = np.cumsum(_ENDS[np.frombuffer(words.data, np.uint8)])[words.starts]
    sentence_starts = np.flatnonzero(np.diff(ended, prepend=-1))
    firsts = _piece_starts(words, sentence_starts)
    edges = np.append(firsts, len(ended))
    piece_bounds = np.searchsorted(firsts, words.bounds)
    text_of = np.repeat(np.arange(len(texts)), np.diff(piece_bounds))
    here = np.arange(len(firsts))
    after = np.searchsorted(edges, firsts + min_words)
    forward = after <= piece_bounds[1:][text_of]
    before = np.searchsorted(firsts, edges[1:] - min_words, side="right") - 1
    backward = (before >= piece_bounds[:-1][text_of]) & np.isin(edges[1:], np.append(sentence_starts, len(ended)))
    runs = np.unique(
        np.concatenate([here[forward] << 32 | after[forward], before[backward] << 32 | (here[backward] + 1)])
    )
    starts, ends = runs >> 32, runs & 0xFFFFFFFF
    hashes = range_hashes(words.hashes, edges[starts], edges[ends]).view(np.int64)
    return Spans(words, edges, ended[firsts], hashes, starts, ends, np.searchsorted(starts, piece_bounds), piece_bounds)


def _span_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for first, texts in text_chunks(batch["text"]):
                spans = sentence_spans(texts, min_words)
                owner = first + np.repeat(np.arange(len(texts)), np.diff(spans.bounds))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(spans.hashes)], ["doc_id", "span"])

    return rows


def _cleaner(min_words: int):
    def clean(text: pa.Array, seen: pa.Array) -> pa.Array:
        cleaned, removed = [], []
        for first, texts in text_chunks(text):
            spans = sentence_spans(texts, min_words)
            for i, value in enumerate(texts):
                a, b = spans.bounds[i : i + 2]
                hashes = spans.hashes[a:b]
                earlier = seen[first + i].as_py()
                drop = np.ones(b - a, bool)
                drop[np.unique(hashes, return_index=True)[1]] = False
                if earlier:
                    drop |= np.isin(hashes, np.array(earlier, np.int64))
                if not drop.any():
                    cleaned.append(value)
                    removed.append(0)
                    continue
                s, e = spans.piece_bounds[i : i + 2]
                depth = np.zeros(e - s + 1, np.int64)
                np.add.at(depth, spans.starts[a:b][drop] - s, 1)
                np.add.at(depth, spans.ends[a:b][drop] - s, -1)
                gone = np.cumsum(depth)[:-1] > 0
                at = spans.words.starts[spans.first_words[s:e]] - spans.words.text_starts[i]
                edges = [0, *at[1:].tolist(), len(value)]
                cleaned.append(b"".join([value[edges[k] : edges[k + 1]] for k in np.flatnonzero(~gone).tolist()]))
                removed.append(len(np.unique(spans.sentences[s:e][gone])))
        return pa.StructArray.from_arrays([pa.array(cleaned, pa.binary()).cast(pa.string()), pa.array(removed, pa.int32())], ["text", "removed"])

    # Spark may copy a deterministic function into a later filter and so clean every text twice,
    # with a second Python worker for each task.
    return F.arrow_udf(clean, "text string, removed int").asNondeterministic()


def remove_repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed_sentences``: how many lost words.

    The first document by doc_id keeps a passage, and in it the first place.  All
    other columns stay as they are.  Null and empty texts and those without a
    repeated passage are unchanged; a copy of an earlier document becomes empty.
    Rows that share a doc_id (null too) count as one document, each cleaned alike.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    spans = materialize(texts.mapInArrow(_span_rows(min_words), "doc_id bigint, span bigint"), "spans")
    repeated = spans.groupBy("span").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    repeated = materialize(repeated.select("span", "first_id"), "spans-repeated")
    seen = materialize(
        spans.join(repeated, "span")
        .where("not (doc_id <=> first_id)")
        .groupBy("doc_id")
        .agg(F.collect_set("span").alias("seen")),
        "spans-seen",
    )
    rows = docs.select(F.struct("*").alias("row")).join(seen, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    cleaned = rows.select("row", _cleaner(min_words)("row.text", "seen").alias("cleaned"))
    return cleaned.select(
        F.col("row").withField("text", F.col("cleaned.text")).withField("removed_sentences", F.col("cleaned.removed")).alias("row")
    ).select("row.*")
