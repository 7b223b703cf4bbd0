"""Reader for the lookup files that people keep by hand in spreadsheets and editors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.functions.columns import trimmed

# Columns of each lookup file: what is looked up and, where there is one, what it stands for.
LOOKUP_FILES = {
    "title_overrides": ("issn_l", "title"),
    "publisher_aliases": ("source_publisher", "canonical_publisher"),
    "excluded_book_sources": ("source_name",),
    "author_overrides": ("author_id", "department_or_school"),
}


def read_lookup_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """A comma-separated file with a header line, its cells cleaned.

    Byte-order marks and surrounding white space go, a byte that is not UTF-8 becomes
    U+FFFD, an empty cell is NULL, and a row without any value is left out.  Cells may
    hold quoted commas, quotes and line breaks.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    rows = spark.read.csv(path, schema=schema, header=True, multiLine=True, escape='"')
    cells = [trimmed(F.replace(F.col(c), F.lit("\ufeff"), F.lit(""))).alias(c) for c in columns]
    return rows.select(*cells).where(F.coalesce(*columns).isNotNull())


def load_lookup_csvs(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of every lookup file ``<folder>/<lookup>.csv`` as (lookup, key_value, mapped_value)."""
    tables = []
    for name, columns in LOOKUP_FILES.items():
        mapped = F.col(columns[1]) if len(columns) > 1 else F.lit(None).cast("string")
        rows = read_lookup_csv(spark, f"{folder.rstrip('/')}/{name}.csv", columns)
        tables.append(rows.select(F.lit(name).alias("lookup"), F.col(columns[0]).alias("key_value"), mapped.alias("mapped_value")))
    return reduce(DataFrame.unionByName, tables)
