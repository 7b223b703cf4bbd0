"""Reader for fetched result pages: JSON objects, one a line, whose ``results`` array holds the records.

Records are parsed one by one with a declared schema.  One that doesn't fit it is
set aside with all its fields and costs no other record of its page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_DAMAGED = "_damaged"


def read_result_pages(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """The records of all pages in ``path``, and the damaged ones as ``record``.

    Fields missing from a record are NULL, unknown ones are ignored.  Damaged are records with a
    value of another type than declared, those without an ``id``, and pages that are no
    JSON object with a ``results`` array (as a whole).
    """
    pages = spark.read.text(path).where(F.trim("value") != "")
    results = F.from_json("value", "results array<string>")["results"]
    records = pages.select(F.explode(F.coalesce(results, F.array("value"))).alias("record"), results.isNull().alias("no_page"))
    declared = StructType([*schema.fields]).add(_DAMAGED, StringType())
    parsed = F.from_json("record", declared, {"columnNameOfCorruptRecord": _DAMAGED})
    read = records.withColumn("row", parsed)
    bad = F.col("no_page") | F.col("row").isNull() | F.col(f"row.{_DAMAGED}").isNotNull() | F.col("row.id").isNull()
    return read.where(~bad).select("row.*").drop(_DAMAGED), read.where(bad).select("record")
