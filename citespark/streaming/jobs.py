"""Tables kept current from landed record files.

Each job reads a folder (or file) of landed Parquet records as a file stream with
a declared schema and appends the fields it needs to a table of its own, through
Spark's file sink.  The sink's checkpoint remembers which files are done, so a restart
resumes and a run without new files reads and writes nothing.  Rows once
written stay as they are: which record of an id counts is decided on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.functions.columns import trimmed, unix_day
from citespark.functions.ranking import latest_per_key
from citespark.operators import citations
from citespark.session import materialize, path_exists
from citespark.sources.schemas import CITED_WORKS, WORKS


def read_landed(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def append_landed(stream: DataFrame, root: str) -> DataFrame:
    """Append every landed file not yet taken to the table ``<root>/records``, then return the whole table."""
    spark, table = stream.sparkSession, f"{root}/records"
    query = (
        stream.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{root}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, table):  # nothing has landed yet
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(table)


def work_rows(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.col("id").alias("work_id"),
        F.col("display_name").alias("title"),
        trimmed("primary_location.source.issn_l").alias("issn_l"),
        F.col("open_access.is_oa").alias("is_oa"),
        "cited_by_count",
        "publication_year",
        "retrieved_at",
    )


def cited_rows(stream: DataFrame) -> DataFrame:
    return stream.select(
        F.col("id").alias("cited_id"), trimmed("issn_l").alias("issn_l"), "publication_year", "is_oa", "retrieved_at"
    )


def incremental_works_ingest(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DataFrame:
    """Ingest landed work records into a table with one current row per work id."""
    return latest_per_key(append_landed(work_rows(read_landed(spark, landing, WORKS, max_files)), root), "work_id")


def cited_works_upsert(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DataFrame:
    """Upsert landed cited-work records into the resolution table keyed by id."""
    return latest_per_key(append_landed(cited_rows(read_landed(spark, landing, CITED_WORKS, max_files)), root), "cited_id")


def streaming_works_by_journal_year(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DataFrame:
    """Works per journal and year, kept current as work records land; the counts are written as a table."""
    current = incremental_works_ingest(spark, landing, root, max_files)
    return materialize(citations.works_by_journal_year(current), "streamed-works-by-journal-year")


def fetch_progress_by_day(
    spark: SparkSession, works_landing: str, cited_landing: str, root: str, max_files: int | None = None
) -> DataFrame:
    """Records and newly seen ids fetched per UTC day, for work and cited-work lookups.

    An id is new on the earliest day any record of it was retrieved, whenever that record arrived.
    """

    def ids(path: str, schema, name: str) -> DataFrame:
        stream = read_landed(spark, path, schema, max_files)
        return stream.select(F.lit(name).alias("dataset"), "id", unix_day("retrieved_at").alias("day"))

    both = ids(works_landing, WORKS, "works").unionByName(ids(cited_landing, CITED_WORKS, "cited_works"))
    per_id_day = append_landed(both, root).groupBy("dataset", "id", "day").agg(F.count(F.lit(1)).alias("records"))
    per_id = per_id_day.groupBy("dataset", "id").agg(F.min("day").alias("day"))
    records = per_id_day.select("dataset", "day", "records", F.lit(0).alias("new_ids"))
    firsts = per_id.select("dataset", "day", F.lit(0).alias("records"), F.lit(1).alias("new_ids"))
    sums = [F.sum(c).cast("long").alias(c) for c in ("records", "new_ids")]
    return records.unionByName(firsts).groupBy("dataset", "day").agg(*sums)
