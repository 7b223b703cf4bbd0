"""Target-like draws, the filter audit and voting quality rules, against plain Python versions."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from citespark.llm import filter_audit, quality_rules, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = ["river", "stone", "École", "of", "the", "mill", "x1", "9", "straße", "was", "a", "leaf"]


def text_of(seed, n):
    picked = np.random.default_rng(seed).choice(VOCABULARY, n).tolist()
    return " ".join(w + "." * (i % 9 == 8) + "\n" * (i % 40 == 39) for i, w in enumerate(picked))


def lowered(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts beside null, blank and very long ones, copies, a repeated row, and columns named as results are."""
    rows = [(i, text_of(i % 50, 15 + i), f"s{i % 3}") for i in range(120)]
    rows += [(200, None, None), (201, "", ""), (202, " \n\t", "s1"), (203, text_of(9, 50_000), "s1"), (204, "| # | # " * 60, "s2")]
    rows += [(205, "LOUD CALL!\n" * 90, "s0"), (206, None, "s0"), (207, text_of(3, 18), "s2"), (207, text_of(3, 18), "s2")]
    return spark.createDataFrame([(*r, 7, "mine") for r in rows], "doc_id long, text string, source string, rank int, part string")


@pytest.fixture(scope="module")
def texts(docs):
    return [(r["doc_id"], r["text"], r["source"]) for r in docs.collect()]


@pytest.mark.parametrize("sort_below", [1, 10_000])
def test_draw_matches_a_full_sort(spark, docs, texts, sort_below):
    target = spark.createDataFrame([("the Mill was 9",), (None,), ("a mill of stone",)], "text string")
    source, wanted = Counter(), Counter()
    for _, text, _ in texts:
        source.update(zlib.crc32(w.encode()) % 10_000 for w in lowered(text))
    for (text,) in target.collect():
        wanted.update(zlib.crc32(w.encode()) % 10_000 for w in lowered(text))

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (wanted.total() + 10_000))))

    expected = []
    for doc_id, text, _ in texts:
        words = lowered(text)
        weight = sum(gain(zlib.crc32(w.encode()) % 10_000) for w in words) // max(len(words), 1)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        expected.append((doc_id, len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    drawn = fit[: 30 * len(fit) // 100]
    found = resampling.draw_like_target(docs, target, percent=30, sort_below=sort_below)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert sorted(r[:4] for r in rows) == sorted(expected)
    assert sorted((r[4], *r[:4]) for r in rows if r[4]) == [(i, *r) for i, r in enumerate(drawn, 1)]


def test_repeated_keys_are_drawn_up_to_the_share(spark):
    rows = spark.createDataFrame([(1, "leaf " * 30)] * 60 + [(None, "leaf " * 30)] * 40, "doc_id long, text string")
    found = resampling.draw_like_target(rows, rows.limit(0), percent=25, sort_below=4).collect()
    assert len(found) == 100 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 26))
    assert resampling.draw_like_target(rows.limit(0), rows).collect() == []


@pytest.mark.parametrize("k", [1, 2, 500, 999, 1000])
def test_kth_key_among_ties(spark, k):
    keys = [(int(b), i) for i, b in enumerate(np.random.default_rng(1).integers(0, 7, 1000))]
    assert resampling.kth_key(spark.createDataFrame(keys, "below long, id long"), k, 1) == sorted(keys)[k - 1]


def plain_audit(texts, labels):
    first = {}
    for doc_id, text, _ in texts:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failures = []
    for doc_id, text, source in texts:
        words, text = SPACED.findall(text or ""), text or ""
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < doc_id,
        }
        failures.append((source or "", {f for f, bad in fails.items() if bad}, *labels.get(doc_id, (0, 0))))
    rows = {}
    for part in {f[0] for f in failures}:
        here, shapley = [f for f in failures if f[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone, left = [f for f in left if name in f[1]], [f for f in left if name not in f[1]]
                shapley[name] += len(gone)
                failing = [f for f in here if name in f[1]]
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(f[1] == {name} for f in here), sum(f[2] for f in gone), sum(f[3] for f in gone)
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {(*k, *v) for k, v in rows.items()}


def test_audit_matches_filters_applied_in_turn(spark, docs, texts):
    once = docs.dropDuplicates(["doc_id"])
    labels = {i: (int(i % 2 == 0), int(i % 5 == 0)) for i in range(0, 207, 3)}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(3, 0, None), (None, 1, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")
    found = {tuple(r) for r in filter_audit.audit_filters(once, table).collect()}
    assert found == plain_audit(sorted(set(texts), key=str), labels)


def test_audit_of_repeated_and_missing_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.limit(0), labels).collect() == []
    twice = spark.createDataFrame([(1, "word", "a"), (1, "word", "a"), (None, "other", "a")], "doc_id long, text string, source string")
    last = filter_audit.audit_filters(twice, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (last["kept"], last["removed"]) == (2, 1)


def test_quality_statistics_match_plain_counts(docs, texts):
    expected = set()
    for doc_id, text, _ in texts:
        text = text or ""
        words = SPACED.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.add((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    judged = quality_rules.judge_quality(docs)
    rows = judged.select("doc_id", *quality_rules.STATISTICS[:5], "base_failed").collect()
    assert len(rows) == len(texts) and {tuple(r) for r in rows} == expected
    assert judged.where("kept and base_failed").isEmpty()
    assert quality_rules.judge_quality(docs.limit(0)).collect() == []


def test_lone_complaints_are_outvoted():
    """Two of six rules see each kind of poor text, and every rule sometimes complains about good ones."""
    rng = np.random.default_rng(5)
    good = rng.random(20_000) < 0.8
    sees = (np.arange(6) // 2 == rng.integers(0, 3, len(good))[:, None]) & ~good[:, None]
    complains = rng.random(sees.shape) < np.where(sees, 0.9, 0.03)
    cast = np.where(complains, -1, 1) * (rng.random(sees.shape) < 0.98)
    rows, texts = np.unique(cast, axis=0, return_counts=True)
    model = quality_rules.learn_accuracies(rows, texts)
    kept = model.kinds(cast)[:, 0] >= 0.5
    assert (kept == good).mean() > 0.95 > 0.88 > (~complains.any(axis=1) == good).mean()
    assert np.abs(model.calls_good[0] - 0.97).max() < 0.02


def test_quality_verdicts_agree_with_labels(spark):
    from citespark.llm.jobs import quality_verdicts

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_verdicts(spark, folder).where(~F.col("base_failed")).join(labels, "doc_id").select("kept", "quality").collect()
    assert np.mean([r["kept"] for r in rows if r["quality"] == 1]) > 0.97
    assert np.mean([r["kept"] for r in rows if r["quality"] == 0]) < 0.1
