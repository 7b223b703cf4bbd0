"""Find licence notices by their rarest words and the distances between them.

Notices are indexed by word: which notice, and at which place in it.  In a file
only the words that are rarest in the corpus are looked up; places that agree on
where a notice would start are candidates, and count when the notice's key
phrase stands at its place there.  Every place of a short phrase holds its rarest
word, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.words import hashed_words, text_chunks

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of licences' standard notices: label, notice, key phrase.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "will the authors be held liable"),
    ("boost-1", "distributed under the boost software license version 1 0", "boost software license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2"),
    ("epl-1", "made available under the terms of the eclipse public license v1 0", "eclipse public license v1 0"),
    ("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("epl-2", "made available under the terms of the eclipse public license v 2 0", "eclipse public license v 2 0"),
    ("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    ("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike"),
    ("cc0", "cc0 1 0 universal", "cc0 1 0 universal"),
    ("cc0", "dedicated the work to the public domain by waiving all of his or her rights", "work to the public domain by waiving"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

# The GNU licences' names differ in one word and their notices in a number, so these must stand whole.
GNU_LICENCES = [
    ("gpl-2", "general", "2"),
    ("gpl-3", "general", "3"),
    ("lgpl-2.1", "lesser general", "2 1"),
    ("lgpl-3", "lesser general", "3"),
    ("agpl-3", "affero general", "3"),
]
GNU_NOTICES = [
    "gnu {} public license version {}",
    "gnu {} public license as published by the free software foundation version {}",
    "gnu {} public license as published by the free software foundation either version {}",
]
NOTICES += [(label, notice.format(name, n), notice.format(name, n)) for label, name, n in GNU_LICENCES for notice in GNU_NOTICES]

RARE_WORDS = 4  # looked up for each notice
LEAST_SHARE = 0.75  # of a notice's words that must stand in their places


@dataclass
class Notice:
    label: str
    words: np.ndarray
    key: slice
    named: bool  # a phrase that must stand there whole


def _notices() -> list[Notice]:
    notices = [(label, phrase, phrase, True) for phrase, label in PHRASES.items()]
    notices += [(label, text, key, False) for label, text, key in NOTICES]
    found = []
    for label, text, key, named in notices:
        at = text.split().index(key.split()[0]) if key == text else len(text[: text.index(key)].split())
        found.append(Notice(label, hashed_words([text.encode()]).hashes, slice(at, at + len(key.split())), named))
    return found


def word_frequencies(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """In how many texts of ``docs`` each of a few hashed words occurs."""
    words = np.unique(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch["text"]):
                found = hashed_words(texts)
                at = np.searchsorted(words, found.hashes).clip(max=len(words) - 1)
                hit = np.flatnonzero(words[at] == found.hashes)
                text_of = np.searchsorted(found.bounds, hit, side="right")
                total += np.bincount(np.unique(text_of * len(words) + at[hit]) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"] % (1 << 64): r["n"] for r in rows}


RESULT = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``licence``.

    ``n_words`` counts the text's words; ``n_base``, ``first_word`` and
    ``last_word`` the places of the naming phrases and the smallest and largest
    word they start at (null without any); ``base_labels`` their labels and
    ``labels`` those of standard notices too, sorted and joined by commas;
    ``score`` the largest share of a found notice's words in place, 0 without
    any.  A null text counts as empty.
    """
    notices = _notices()
    counts = word_frequencies(docs, np.concatenate([n.words for n in notices]))
    postings: dict[int, list[tuple[int, int]]] = {}
    for i, notice in enumerate(notices):
        places = sorted(range(len(notice.words)), key=lambda p: (counts.get(int(notice.words[p]), 0), p))
        for place in places[: 1 if notice.named else RARE_WORDS]:
            postings.setdefault(int(notice.words[place]), []).append((i, place))
    rare = np.array(sorted(postings), np.uint64)

    def scan(text: pa.Array) -> pa.Array:
        rows = []
        for _, texts in text_chunks(text):
            words = hashed_words(texts)
            hashes = words.hashes
            at = np.searchsorted(rare, hashes).clip(max=len(rare) - 1)
            hits = np.flatnonzero(rare[at] == hashes)
            found: list[dict[tuple[int, int], float]] = [{} for _ in texts]
            for place, text_at in zip(hits.tolist(), (np.searchsorted(words.bounds, hits, side="right") - 1).tolist(), strict=True):
                low, high = words.bounds[text_at : text_at + 2].tolist()
                for i, offset in postings[int(hashes[place])]:
                    notice, start = notices[i], place - offset
                    if (i, start - low) in found[text_at]:
                        continue
                    a, b = start + notice.key.start, start + notice.key.stop
                    if a < low or b > high or not np.array_equal(hashes[a:b], notice.words[notice.key]):
                        continue
                    inside = slice(max(low - start, 0), min(high - start, len(notice.words)))
                    share = float((hashes[start + inside.start : start + inside.stop] == notice.words[inside]).sum()) / len(notice.words)
                    if share >= LEAST_SHARE:
                        found[text_at][i, start - low] = share
            for matches, n in zip(found, np.diff(words.bounds).tolist(), strict=True):
                base = [(start, notices[i].label) for i, start in matches if notices[i].named]
                rows.append(
                    {
                        "n_words": n,
                        "n_base": len(base),
                        "first_word": min(base)[0] if base else None,
                        "last_word": max(base)[0] if base else None,
                        "base_labels": ",".join(sorted({label for _, label in base})),
                        "labels": ",".join(sorted({notices[i].label for i, _ in matches})),
                        "score": max(matches.values(), default=0.0),
                    }
                )
        return pa.array(rows, RESULT_TYPE)

    return docs.select(F.struct("*").alias("row"), F.arrow_udf(scan, RESULT)("text").alias("licence")).select(
        F.col("row").withField("licence", F.col("licence")).alias("row")
    ).select("row.*")


RESULT_TYPE = pa.struct(
    [
        (name, {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind])
        for name, kind in (column.split() for column in RESULT.split(", "))
    ]
)
