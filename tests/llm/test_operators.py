"""Corpus operators on small tables, against plain Python versions of the same results."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citespark.llm import fingerprints, jaccard_join, language, licences, mixing, nearest, packing, repeated_spans, sharding, toxicity
from citespark.llm.jobs import default_tokenizer

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, label string, language string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "sa", "te") for b in ("dor", "fin", "gal", "hem", "jun")]


def prose(seed, n):
    """Made-up words, ten to a sentence."""
    picked = np.random.default_rng(seed).choice(WORDS, n).tolist()
    return " ".join(w + "." * (i % 10 == 9) for i, w in enumerate(picked))


def docs_of(spark, rows):
    """Documents from (doc_id, text, lang, source), with columns that operators use names of inside."""
    return spark.createDataFrame([(*r, None, "x", None, "y") for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, ties and repeated rows."""
    shared = prose(1, 80)
    rows = [
        (1, shared, "en", "a"), (1, shared, "en", "a"), (2, None, None, None), (3, "", "fr", "b"), (None, "lost page", "en", ""),
        (4, "12 ... 34", None, "a"), (5, prose(2, 60000), "en", "b"), (6, shared, "de", "b"), (7, prose(3, 30) + " " + shared, "fr", "a"),
    ]
    return docs_of(spark, rows)


def operators(spark):
    return {
        "language": lambda d: language.identify_languages(d, language.fit_languages(d)),
        "packing": lambda d: packing.pack_documents(d, default_tokenizer()),
        "fingerprints": fingerprints.fingerprint_documents,
        "mixing": mixing.mix_sources,
        "sharding": sharding.assign_shards,
        "spans": repeated_spans.remove_repeated_spans,
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, d.select("doc_id", F.lit(None).cast("int").alias("toxic")))),
        "licences": licences.scan_licences,
        "similar": jaccard_join.similar_documents,
    }


@pytest.mark.parametrize("name", list(operators(None)))
def test_odd_and_empty_tables(spark, odd, name):
    result = operators(spark)[name](odd)
    ids = {r["doc_id"] for r in result.select("doc_id").collect()}
    assert ids == {None, 1, 2, 3, 4, 5, 6, 7}
    assert operators(spark)[name](odd.limit(0)).collect() == []


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    texts = {1: "It's  3 o'clock\tÉCOLE naïve\x1c…", 2: None, 3: prose(5, 9000), 4: "a", 5: "a", 6: "<|endoftext|> x"}
    docs = docs_of(spark, [(i, t, None, None) for i, t in texts.items()])
    rows = packing.pack_documents(docs, default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for r in rows:
        ids = np.array([*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        part = ids[r["start"] : r["start"] + r["length"]]
        assert r["start"] == 4096 * r["piece"] and r["ids_crc32"] == zlib.crc32(part.tobytes())
    check_places(rows, 4096)


def check_places(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_plan_covers_every_rank_and_packs_tightly():
    histogram = {int(k): int(v) for k, v in zip(*np.unique(np.random.default_rng(0).integers(1, 101, 5000), return_counts=True), strict=True)}
    plan = packing.plan_sequences(histogram, 100)
    used = {}
    for length, low, high, first, each, offset in plan:
        for rank in range(low, high):
            used.setdefault(first + (rank - low) // each, []).append((offset + (rank - low) % each * length, length))
    assert sum(map(len, used.values())) == 5000
    for places in used.values():
        ends = [0, *[o + n for o, n in sorted(places)]]
        assert ends[:-1] == [o for o, _ in sorted(places)] and ends[-1] <= 100
    assert len(used) <= 1.01 * sum(k * v for k, v in histogram.items()) / 100 + 1


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)).round(2)
    vectors[100:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [1.0, None] * 4), (1100, [float("nan")] * 8), (None, [1.0] * 8), (1150, [2.0])]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * vectors)
    expected = set()
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected


def test_distances_rule_out_most_vectors_of_other_clusters():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12)) * 900
    vectors = np.floor(centres[rng.integers(0, 6, 2000)] + rng.normal(size=(2000, 12)) * 20)
    leaves = [{"page": 0, **leaf} for leaf in nearest.leaves_of(np.arange(2000), vectors)]
    group = nearest.Neighbours(np.arange(50), vectors[:50], np.full(50, -np.inf), 5)
    group.visit(pa.RecordBatch.from_pylist(leaves, nearest._leaf_schema()))
    for q in range(50):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(2000), -scores)) if i != q][:5]
        assert group.best_ids[q].tolist() == order
        assert group.best_scores[q].tolist() == scores[order].tolist()
    assert group.scored < 50 * 2000 / 2


def test_queries_in_several_blocks_and_no_vectors_at_all(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_BYTES", 8 * 3 * 7)
    rows = [(i, [float(i % 5), 1.0, -float(i)]) for i in range(30)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(table, F.lit(True), 2).collect()
    whole = 256 * np.array([v for _, v in rows])
    expected = set()
    for q in range(30):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(30), -scores)) if i != q][:2]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected
    assert nearest.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_similar_documents_match_brute_force(spark):
    texts = {i: prose(i, 200) for i in range(20)}
    for i in range(20, 60):  # edited copies of three texts, in long chains
        words = texts[i % 3].split()
        words[i % 40 * 4] = "changed"
        texts[i] = " ".join(words)
    texts[60] = texts[5]
    rows = jaccard_join.similar_documents(docs_of(spark, [(i, t, None, None) for i, t in texts.items()])).collect()
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in texts.items() for w in [re.findall(r"\w+", t)]}
    links = {a: [b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    assert {r["doc_id"]: r["n_links"] for r in rows} == {a: len(b) for a, b in links.items()}
    for r in rows:
        group, todo = {r["doc_id"]}, [r["doc_id"]]
        while todo:
            new = set(links[todo.pop()]) - group
            group |= new
            todo += new
        assert r["class_id"] == min(group)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_pairs_in_the_most_split_buckets_meet(threshold):
    missed = (1 - threshold**jaccard_join.LEVELS) ** jaccard_join.runs_for(threshold, 0.999)
    assert missed <= 0.001


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_SETS", 7)
    base = prose(9, 300).split()
    rows = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]]), None, None) for i in range(60)]
    found = jaccard_join.similar_documents(docs_of(spark, rows)).collect()
    assert {r["class_id"] for r in found} == {0} and {r["n_links"] for r in found} == {59}


def test_near_copies_are_found_in_few_tasks(spark):
    """Spark's driver handles and records every task, so its memory grows with their number."""
    texts = [prose(i % 30, 100) + f" ending{i}" for i in range(90)]
    docs = docs_of(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    settings = {
        "spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.minPartitionNum": "8",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    tracker = spark.sparkContext.statusTracker()
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        spark.sparkContext.setJobGroup("few-tasks", "near copies")
        kept = jaccard_join.keep_one_per_class(docs, jaccard_join.similar_documents(docs)).collect()
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("few-tasks")]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    stages = [tracker.getStageInfo(s) for s in {s for j in jobs for s in j.stageIds}]
    assert sorted(r["doc_id"] for r in kept) == list(range(30))
    tasks = sum(s.numCompletedTasks for s in stages if s)
    assert 0 < tasks < 1130


def test_repeated_passages_stay_once(spark):
    passage = prose(11, 60)
    texts = {1: prose(12, 100) + "\n" + passage, 2: passage + "\n" + prose(13, 100), 3: prose(14, 100), 4: f"{passage}\n{passage}"}
    rows = repeated_spans.remove_repeated_spans(docs_of(spark, [(i, t, None, None) for i, t in texts.items()]))
    found = {r["doc_id"]: r["text"] for r in rows.collect()}
    assert found == {1: texts[1], 2: prose(13, 100), 3: texts[3], 4: ""}


@pytest.mark.parametrize("marks", [True, False])
def test_passages_inside_sentences_are_found(spark, marks):
    """Every document that shares 51 words in a row with an earlier one is cut, and none that shares fewer than 38."""
    rng = np.random.default_rng(21)
    texts = {}
    for i in range(120):
        words = [f"{a}{b}" + "." * int(marks and b < 90) for a, b in rng.integers(0, 900, (260, 2))]
        if i >= 40:  # a passage of the text forty places back, at any place of both
            n, here, there = (51, 90, 30)[i % 3], *rng.integers(0, 160, 2)
            words[here : here + n] = texts[i - 40].split()[there : there + n]
        texts[i] = " ".join(words)
    sets = {i: {tuple(w[k : k + 51]) for k in range(len(w) - 50)} for i, t in texts.items() for w in [re.findall(r"\w+", t)]}
    expected = {i for i in sets if any(sets[i] & sets[j] for j in range(i))}
    rows = repeated_spans.remove_repeated_spans(docs_of(spark, [(i, t, None, None) for i, t in texts.items()])).collect()
    assert {r["doc_id"] for r in rows if r["removed_sentences"]} == expected and len(expected) == 53
    for r in rows:
        kept, whole = re.findall(r"\w+", r["text"]), re.findall(r"\w+", texts[r["doc_id"]])
        lost = (51, 90, 30)[r["doc_id"] % 3] if r["doc_id"] in expected else 0
        assert max(lost - 13, 0) <= len(whole) - len(kept) <= lost


def test_mix_keeps_documents_and_flattens_weights(spark):
    rows = [(i, "w " * 10, None, "large" if i < 4000 else "small") for i in range(4400)]
    mixed = mixing.mix_sources(docs_of(spark, rows), max_repeats=2.0).groupBy("source").agg(F.count("*"), F.countDistinct("doc_id"))
    found = {r[0]: (r[1], r[2]) for r in mixed.collect()}
    assert found["large"] == (4000, 4000)
    assert found["small"][1] == 400 and abs(found["small"][0] - 800) <= 8


def test_shards_keep_to_the_limit(spark):
    rows = [(i, "x" * 100, None, None) for i in range(500)] + [(9999, "y" * 100, None, None)] * 300 + [(7777, "z" * 5000, None, None)]
    sizes = {}
    for r in sharding.assign_shards(docs_of(spark, rows), 2000).collect():
        sizes.setdefault(r["shard"], []).append(r["bytes"])
    assert sum(map(len, sizes.values())) == 801
    assert all(sum(s) <= 2000 or s == [5000] for s in sizes.values())


def test_licence_places_match_plain_search(spark):
    texts = [
        "Released under the MIT License. Under the mit license", "apache license, VERSION 2.0 under the MIT licence", "cc by-nc 4.0",
        "GNU General Public License, version 3.", "the mit", None,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ]  # licence texts shortened for the test
    rows = licences.scan_licences(docs_of(spark, [(i, t, None, None) for i, t in enumerate(texts)])).select("doc_id", "licence.*")
    found = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in rows.collect()}
    assert found == {
        0: (9, 2, 1, 5, "mit", "mit"), 1: (9, 1, 0, 0, "apache-2", "apache-2"), 2: (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
        3: (6, 0, None, None, "", "gpl-3"), 4: (2, 0, None, None, "", ""), 5: (0, 0, None, None, "", ""),
        6: (16, 0, None, None, "", "mit"),
    }


def test_gpl_file_headers_are_found(spark):
    header = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public"
        " License as published by\n# the Free Software Foundation{} version {} of the License, or\n# (at your option) any later version."
    )
    texts = [header.format(*x) for x in [("", ", either", 3), ("", "; either", 2), ("", ";", 2), ("Lesser ", ", either", 3), ("Affero ", ", either", 3)]]
    rows = licences.scan_licences(docs_of(spark, [(i, t, None, None) for i, t in enumerate(texts)])).select("doc_id", "licence.labels")
    assert dict(map(tuple, rows.collect())) == {0: "gpl-3", 1: "gpl-2", 2: "gpl-2", 3: "lgpl-3", 4: "agpl-3"}


@pytest.mark.parametrize(
    ("notice", "label"),
    [
        ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License", "lgpl-2.1"),
        ("This file is part of it. GNU Lesser General Public License, version 3.", "lgpl-3"),
        ("the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", "agpl-3"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
        ("are made available under the terms of the Eclipse Public License 2.0 which is available at", "epl-2"),
        ("SPDX: CC0 1.0 Universal", "cc0"),
        ("Distributed under the Boost Software License, Version 1.0.", "boost-1"),
        ("the General Public License, version 3, of another house", ""),
    ],
)
def test_each_notice_gets_its_own_label_alone(spark, notice, label):
    text = f"{prose(7, 40)} {notice} {prose(8, 40)}"
    (row,) = licences.scan_licences(docs_of(spark, [(1, text, None, None)])).select("licence.*").collect()
    assert (row["labels"], row["base_labels"], row["n_base"]) == (label, "", 0)


def test_fingerprints_tell_edits_from_other_texts(spark):
    rows = fingerprints.fingerprint_documents(docs_of(spark, [(i, prose(i, 400), None, None) for i in range(30)])).collect()
    assert min(r["near_edited"] for r in rows) > 0.5 > 0.3 > max(r["near_next"] for r in rows)


def _folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_accuracy_on_held_out_documents(spark):
    from citespark.llm.jobs import language_predictions

    docs = spark.read.parquet(f"{_folder()}/documents.parquet").select("doc_id", "lang")
    found = language_predictions(spark, _folder()).where("held_out").join(docs, "doc_id").select("lang", "lang_pred", "rejected").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert np.mean([r["rejected"] for r in found]) < 0.01


@pytest.mark.parametrize("foreign", ["de", "en", "es", "fr"])
def test_language_that_was_never_learned_is_rejected(spark, foreign):
    docs = spark.read.parquet(f"{_folder()}/documents.parquet").where("length(text) > 0")
    model = language.fit_languages(docs.where(F.col("lang") != foreign))
    rows = language.identify_languages(docs.where("lang is not null"), model).select("lang", "language.rejected").collect()
    assert np.mean([r["rejected"] for r in rows if r["lang"] == foreign]) > 0.9
    assert np.mean([r["rejected"] for r in rows if r["lang"] != foreign]) < 0.02


def test_every_typical_word_makes_a_text_toxic(spark):
    letters = "bcdfghjklmnpqrstvwxz"
    rude = [a + "u" + b for a in letters for b in letters][:300] + [f"{a}o{b}o{a}" for a in letters for b in letters][:300]  # made up for the test
    rows = [(i, f"{prose(i, 30)} {' '.join(rude[i % 20 :: 20]) if i % 2 else ''} {prose(i + 1, 9)}", None, None) for i in range(1600)]
    rows += [(5000 + i, f"{prose(i, 30)} {' '.join(rude[i::20])} {prose(i, 9)}", None, None) for i in range(1, 20, 2)]
    docs = docs_of(spark, rows)
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 5000").select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    hits = toxicity.WordHits(model.common, model.typical)
    typical = {w for i in range(1, 20, 2) for w in rude[i::20]}
    assert [w for w in sorted(typical) if hits[w.encode()] <= model.share] == []
    assert [w for w in WORDS if hits[w.encode()] > model.share] == []


def test_toxicity_on_held_out_documents(spark):
    from citespark.llm.jobs import toxicity_scores

    labels = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/labels.parquet")
    scored = toxicity_scores(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1").where("held_out").join(labels.where("toxic is not null"), "doc_id")
    rows = scored.select("score", "toxic").collect()
    toxic, other = (np.array([r["score"] for r in rows if r["toxic"] == t]) for t in (1, 0))
    assert (toxic[:, None] > other).mean() > 0.85
