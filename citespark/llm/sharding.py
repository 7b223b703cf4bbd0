"""Cut a corpus into shards of bounded size by extendible hashing.

A document's shard is named by the first bits of its hash.  Only a shard over
the byte limit is split, by one more bit, so shard sizes adapt to the data and a
document keeps its shard unless that shard grows.  The bits are looked at four at
a time: one pass sums the bytes of all sixteen parts of every open shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citespark.llm.numbering import numbered
from citespark.session import materialize

SHARD_BYTES = 32 << 20
_STEP = 4


def _name(bits: F.Column, depth: F.Column) -> F.Column:
    """The bits of a shard as text; the whole corpus is ``*``."""
    return F.when(depth == 0, F.lit("*")).otherwise(F.lpad(F.bin(bits), depth, "0"))


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """doc_id, shard, bytes (UTF-8 length of the text) for every row of ``docs``.

    The texts of a shard have at most ``shard_bytes`` together; a single larger
    text is a shard of its own.  Repeated rows share all hash bits; where they
    outgrow a shard they go to overflow shards, numbered after a dot.  Null and
    empty texts have no bytes.
    """
    rows = materialize(
        docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("doc_id", "text").alias("key"),
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"),
        ),
        "sharding-rows",
    )
    done, left = [], rows
    for depth in range(0, 64, _STEP):
        finest = depth + _STEP
        cells = (
            left.withColumn("cell", F.shiftrightunsigned("key", 64 - finest))
            .groupBy("cell")
            .agg(F.sum("bytes").alias("bytes"), (F.min("key") == F.max("key")).alias("alike"))
        )
        # The fewest bits whose part fits; hashes that are all equal can't be split further.
        fits = [
            F.when(F.sum("bytes").over(Window.partitionBy(F.shiftrightunsigned("cell", finest - bits))) <= shard_bytes, F.lit(bits))
            for bits in range(depth + 1 if depth else 0, finest + 1)
        ]
        over = F.col("alike") & (F.col("bytes") > shard_bytes)
        cells = materialize(
            cells.select("cell", F.coalesce(*fits, F.when(over, F.lit(finest))).alias("depth"), over.alias("over")), "sharding-cells"
        )
        placed = left.withColumn("cell", F.shiftrightunsigned("key", 64 - finest)).join(cells, "cell")
        bits = F.expr(f"shiftrightunsigned(cell, {finest} - depth)")
        done.append(
            placed.where("depth is not null").select("doc_id", _name(bits, F.col("depth")).alias("shard"), "bytes", "key", "over")
        )
        if cells.where("depth is null").isEmpty():
            break
        left = materialize(placed.where("depth is null").select("doc_id", "key", "bytes"), "sharding-open")
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    result = materialize(result, "sharding-placed")
    fitting = result.where("not over").select("doc_id", "shard", "bytes")
    # Rows of one hash are alike, so a fixed number of them fills an overflow shard.
    each = F.greatest(F.floor(F.lit(shard_bytes) / F.col("bytes")), F.lit(1))
    overflow = numbered(result.where("over"), "key", ["doc_id"], "n").select(
        "doc_id", F.concat_ws(".", "shard", F.floor(F.col("n") / each).cast("string")).alias("shard"), "bytes"
    )
    return fitting.union(overflow)
