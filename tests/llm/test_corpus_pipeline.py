"""Stages of the corpus pipeline on a small table with nulls, repeated rows and columns of clashing names."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from citespark.llm.jobs import default_tokenizer

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, language string, removed_sentences string, mix_pass string"
ENGLISH = "the of and to in that with from which their would about there could other people little great small house".split()
FRENCH = "les des une dans pour avec sont cette mais nous vous leur tout plus maison petite grande toujours encore jamais".split()


def prose(seed, words):
    """Made-up text, ten words to a sentence."""
    picked = np.random.default_rng(seed).choice(words, 120).tolist()
    return " ".join(w + "." * (i % 10 == 9) for i, w in enumerate(picked))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {i: (prose(i, FRENCH if i % 2 else ENGLISH), "fr" if i % 2 else "en") for i in range(40)}
    shared = " ".join(prose(99, ENGLISH).split()[:70])
    texts[40], texts[41] = texts[4], (f"{shared} {prose(50, ENGLISH)}", "en")
    texts[42] = f"{prose(51, ENGLISH)} {shared}", "en"
    rows = [(i, text, lang, "web" if i % 3 else "books", len(text)) for i, (text, lang) in texts.items()]
    rows += [rows[5], (43, None, None, None, None), (44, "", "en", "web", 0), (45, "12 + 34", None, "web", 7)]
    return spark.createDataFrame([(*r, "given", "given", "given") for r in rows], COLUMNS)


def stage(spark, docs, name):
    found = dict(pipeline.STAGES)[name](spark, docs, "")
    assert found.columns == docs.columns
    rows = found.collect()
    assert {(r["language"], r["removed_sentences"], r["mix_pass"]) for r in rows} <= {("given",) * 3}
    return rows


def test_texts_without_letters_go(spark, docs):
    kept = [r["doc_id"] for r in stage(spark, docs, "language identification")]
    assert not {43, 44, 45} & set(kept) and kept.count(5) == 2 and len(set(kept)) >= 40


def test_one_of_each_copy_stays(spark, docs):
    kept = [r["doc_id"] for r in stage(spark, docs, "near copies")]
    assert 4 in kept and 40 not in kept and kept.count(5) == 1


def test_shared_passage_stays_in_the_first_document(spark, docs):
    texts = {r["doc_id"]: r for r in docs.collect()}
    found = {r["doc_id"]: r for r in stage(spark, docs.where("doc_id > 40"), "repeated passages")}
    assert found[41]["text"] == texts[41]["text"]
    assert len(found[42]["text"].split()) < 140 and found[42]["n_chars"] == len(found[42]["text"])


def test_every_text_is_cleaned_once(spark, docs):
    cleaned = dict(pipeline.STAGES)["repeated passages"](spark, docs, "")
    assert cleaned._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_mixing_loses_no_document(spark, docs):
    assert {r["doc_id"] for r in stage(spark, docs, "source mixing")} == {r["doc_id"] for r in docs.collect()}


def test_sequences_hold_the_tokens_of_every_document(spark, docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    long = " ".join(prose(i, ENGLISH) for i in range(60))
    more = spark.createDataFrame([(5, "another text", "en", "web", 12), (None, long, "en", "web", len(long))] * 2, docs.columns[:5])
    docs = docs.unionByName(more, allowMissingColumns=True)
    sequences, found = {}, {}
    for r in dict(pipeline.STAGES)["packing"](spark, docs, "").collect():
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for pieces in sequences.values():
        end = 0
        for offset, doc_id, start, ids in sorted(pieces, key=lambda p: p[0]):
            assert offset == end
            end += len(ids)
            found.setdefault((doc_id, start), []).append(ids)
        assert end <= 4096
    expected = {}
    for r in docs.collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 4096):
            expected.setdefault((r["doc_id"], start), []).append(ids[start : start + 4096])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert (None, 4096) in found


def test_empty_table_stays_empty(spark, docs):
    rows = docs.limit(0)
    for _, apply in pipeline.STAGES:
        assert apply(spark, rows, "").isEmpty()
