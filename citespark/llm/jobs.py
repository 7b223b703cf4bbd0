"""Corpus jobs over a data folder: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds documents.parquet (doc_id, text, lang, source), labels.parquet
(doc_id, quality, toxic), benchmark.parquet (text) and embeddings.parquet (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.llm.filter_audit import audit_filters
from citespark.llm.fingerprints import fingerprint_documents
from citespark.llm.jaccard_join import similar_documents
from citespark.llm.language import fit_languages, identify_languages
from citespark.llm.licences import scan_licences
from citespark.llm.mixing import mix_sources, token_count
from citespark.llm.nearest import nearest_vectors
from citespark.llm.packing import place_documents
from citespark.llm.quality_rules import judge_quality
from citespark.llm.repeated_spans import remove_repeated_spans
from citespark.llm.resampling import draw_like_target
from citespark.llm.sharding import assign_shards
from citespark.llm.toxicity import fit_toxicity, score_toxicity


def default_tokenizer() -> str:
    """The tokenizer file that sequences are packed for, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(folds: int) -> F.Column:
    """The fold of a document, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a
    known one; ``held_out`` marks the others, to measure accuracy on."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score", "language.rejected")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return place_documents(_documents(spark, data_dir), tokenizer_path or default_tokenizer())


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, 5)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fingerprint of every document, with its likeness to an edited copy and to the next document."""
    return fingerprint_documents(_documents(spark, data_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix: a row for each time a document is read, in no order; sort by position."""
    mixed = mix_sources(_documents(spark, data_dir).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", token_count("text").alias("tokens"), "mix_pass", "mix_position")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of at most 32 MB of text."""
    return assign_shards(_documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages cut that an earlier one holds."""
    cleaned = remove_repeated_spans(_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "text", "removed_sentences")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels; ``held_out`` marks the rest."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan_licences(_documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "licence.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies and the number of near copies of every document."""
    return similar_documents(_documents(spark, data_dir))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return draw_like_target(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes in every order, for each source."""
    return audit_filters(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth training on, by rules that vote."""
    judged = judge_quality(_documents(spark, data_dir))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *base, "base_failed", "kept", "good_probability")
