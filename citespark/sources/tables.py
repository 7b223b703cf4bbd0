"""Readers for the landed tables and the hand-kept lookup files.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of
parts).  Everything is read with its declared schema, so Catalyst prunes
nested columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citespark.functions.columns import clean_text
from citespark.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_parts(spark: SparkSession, pattern: str, name: str) -> DataFrame:
    """All Parquet parts matching a glob as one table; no match is an error."""
    return spark.read.schema(TABLES[name]).parquet(pattern)


def clean_lookup(df: DataFrame, *, required: tuple[str, ...] = ()) -> DataFrame:
    """A hand-edited lookup with every string cell trimmed of white space and
    byte-order marks and blank cells as NULL; rows blank in a ``required``
    column are dropped."""
    cols = [
        clean_text(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in df.schema.fields
    ]
    out = df.select(*cols)
    for c in required:
        out = out.where(F.col(c).isNotNull())
    return out
