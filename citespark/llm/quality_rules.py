"""Judge text quality by rules that vote instead of vetoing.

Each rule calls a text good or poor, or abstains.  How far to trust a rule is
learned without labels: expectation-maximisation alternates between what each text
probably is, good or poor in some way, and how often each rule is right about such texts.  It
runs on the number of texts with each combination of votes, so it counts every
text and its size doesn't grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citespark.session import materialize

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_words", "n_symbol_words",
    "n_capitals", "n_stops",
)
LEAST_WORDS = 50
ROUNDS = 100

_CAPITALS = bytes(range(65, 91))
_LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalpha())
_NO_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS and b > 32)
_NO_LETTERS = bytes(b for b in range(256) if b not in _LETTERS and b > 32)


def _repeated_words(words: list[bytes]) -> int:
    """Words in windows of three that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    again = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def describe(text: bytes | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of one UTF-8 text; words and lines are parted by ASCII white space and line feeds."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined.decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(text.translate(None, _NO_LETTERS).split()),
        len(text.translate(None, _NO_SYMBOLS).split()),
        len(text) - len(text.translate(None, _CAPITALS)),
        text.count(b".") + text.count(b"!") + text.count(b"?"),
    )


def text_statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of each text; a null text has none of anything."""

    def measure(texts: pa.Array) -> pa.Array:
        rows = [describe(t.as_py()) for t in texts.cast(pa.large_binary())]
        columns = np.array(rows, np.int64).reshape(len(rows), len(STATISTICS)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(STATISTICS))

    return F.arrow_udf(measure, ", ".join(f"{name} long" for name in STATISTICS))(text)


def votes(s: Column) -> dict[str, Column]:
    """Each rule's vote on a struct of statistics: 1 good, -1 poor, 0 abstains."""

    def rule(good: Column, poor: Column) -> Column:
        return F.when(poor, -1).when(good, 1).otherwise(0)

    words, lines = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["n_lines"], F.lit(1))
    symbols, repeats, copies = s["n_symbols"] / words, s["n_repeat_words"] / words, s["n_dup_lines"] / lines
    letters, marked, length = s["n_letter_words"] / words, s["n_symbol_words"] / words, s["word_chars"] / words
    capitals = s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1))
    per_stop = s["n_words"] / F.greatest(s["n_stops"], F.lit(1))
    return {
        "few symbols": rule(symbols <= 0.02, symbols > 0.1),
        "words without symbols": rule(marked <= 0.05, marked > 0.3),
        "words have letters": rule(letters >= 0.9, letters < 0.8),
        "words of usual length": rule(length.between(3, 10), ~length.between(2, 15)),
        "few capitals": rule(capitals <= 0.1, capitals > 0.3),
        "few repeated words": rule(repeats <= 0.1, repeats > 0.3),
        "few repeated lines": rule((copies <= 0.05) & (s["n_lines"] > 1), copies > 0.3),
        "sentences of usual length": rule(per_stop.between(4, 40), ~per_stop.between(2, 100)),
    }


@dataclass
class QualityModel:
    """Kinds of texts, the good ones first: the share of each, and how often each rule,
    where it votes, calls texts of that kind good (a row for each kind)."""

    shares: np.ndarray
    calls_good: np.ndarray

    def kinds(self, cast: np.ndarray) -> np.ndarray:
        """The probability of each kind for texts with these votes (a row each)."""
        odds = np.log(self.shares) + (cast > 0) @ np.log(self.calls_good).T + (cast < 0) @ np.log(1 - self.calls_good).T
        likely = np.exp(odds - odds.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def learn_accuracies(cast: np.ndarray, texts: np.ndarray) -> QualityModel:
    """Fit the model to distinct combinations of votes and the number of texts with each.

    A text can be poor in as many ways as there are rules, so there is a kind for
    each.  To start with, a text is as likely good as it is of the kind of any one rule
    that calls it poor.  One text with either vote is added to each count, so
    that no rule is ever certain.  A complaint that no other rule ever shares is believed
    where it is frequent: nothing tells it from a fault that only one rule sees.
    """
    poor = (cast < 0).astype(float)
    kinds = np.column_stack([np.ones(len(cast)), poor])
    kinds /= kinds.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        weights = (kinds * texts[:, None]).T
        shares = weights.sum(axis=1) + 1
        model = QualityModel(shares / shares.sum(), (weights @ (cast > 0) + 1) / (weights @ (cast != 0) + 2))
        kinds = model.kinds(cast)
    return model


def fit_quality(statistics: DataFrame) -> QualityModel:
    """Learn from all rows of ``statistics`` (a struct column of that name).

    The driver sees one row for each combination of votes, 3**8 at most."""
    counted = statistics.select(*[v.cast("int").alias(name) for name, v in votes(F.col("statistics")).items()])
    rows = [tuple(r) for r in counted.groupBy(*counted.columns).count().collect()]
    table = np.array(sorted(rows), float).reshape(len(rows), len(counted.columns) + 1)
    return learn_accuracies(table[:, :-1], table[:, -1])


def good_probability(statistics: Column, model: QualityModel) -> Column:
    """The probability that a text with these statistics is good."""
    cast = list(votes(statistics).values())
    shares, up, down = np.log(model.shares), np.log(model.calls_good), np.log(1 - model.calls_good)
    against = F.lit(1.0)
    for kind in range(1, len(shares)):
        odds = F.lit(float(shares[kind] - shares[0]))
        for vote, u, d in zip(cast, (up[kind] - up[0]).tolist(), (down[kind] - down[0]).tolist(), strict=True):
            odds += F.when(vote > 0, u).when(vote < 0, d).otherwise(0.0)
        against += F.exp(odds)
    return 1 / against


def judge_quality(docs: DataFrame) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``good_probability`` and ``kept`` of every document.

    A text under ``LEAST_WORDS`` words, or with over half of its words in repeated
    windows of three, fails outright; any other is kept if it is more likely good than poor.
    Null, empty and blank texts have no words and fail.  Repeated rows are judged
    alike, each on a row of its own.  Other columns of ``docs`` are not read.
    """
    found = materialize(docs.select("doc_id", text_statistics(F.col("text")).alias("statistics")), "text-statistics")
    s = F.col("statistics")
    failed = (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
    rated = found.select("doc_id", "statistics.*", failed.alias("base_failed"), good_probability(s, fit_quality(found)).alias("good_probability"))
    return rated.withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))
