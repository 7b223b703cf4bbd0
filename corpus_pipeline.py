"""Turn raw documents into packed training sequences.

``run`` reads documents.parquet and applies the stages in turn; each result is
written and read again by the next.  All stages but the last take and return the
columns of documents, further ones included, whatever their names.  An empty table
stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.llm.jaccard_join import keep_one_per_class, similar_documents
from citespark.llm.jobs import default_tokenizer
from citespark.llm.language import fit_languages, identify_languages
from citespark.llm.mixing import mix_sources
from citespark.llm.packing import pack_documents
from citespark.llm.repeated_spans import remove_repeated_spans
from citespark.session import materialize


BATCH_TEXTS = 1000
ADDED = {name: f"_given_{name}" for name in ("language", "removed_sentences", "mix_pass", "mix_position")}
GIVEN = {given: name for name, given in ADDED.items()}  # columns of these names that documents had before


def _pass_few_texts(spark: SparkSession) -> None:
    """Hand texts to Python in small batches: Spark's usual 10,000 rows are tens of megabytes of
    text, held several times over in every task.  The setting stays with the session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, have no letter or resemble none of the corpus's languages; repeated rows stay."""
    _pass_few_texts(spark)
    found = identify_languages(docs.withColumnsRenamed(ADDED), fit_languages(docs))
    return found.where(~F.col("language.rejected")).drop("language").withColumnsRenamed(GIVEN)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    _pass_few_texts(spark)
    return keep_one_per_class(docs, similar_documents(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; drop documents that held nothing else."""
    _pass_few_texts(spark)
    cleaned = remove_repeated_spans(docs.withColumnsRenamed(ADDED))
    emptied = (F.col("removed_sentences") > 0) & (F.trim("text") == "")
    kept = cleaned.where(~F.coalesce(emptied, F.lit(False)))
    changed = F.when(F.col("removed_sentences") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).drop("removed_sentences").withColumnsRenamed(GIVEN)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that large ones weigh less; none is dropped."""
    return mix_sources(docs.withColumnsRenamed(ADDED)).drop("mix_pass", "mix_position").withColumnsRenamed(GIVEN)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences: the tokens of every piece of every document, with their place."""
    _pass_few_texts(spark)
    return pack_documents(docs, default_tokenizer(), task_words=100_000)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
