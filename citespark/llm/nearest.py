"""Exact nearest vectors by inner product with metric trees.

Vectors are dealt to pages by their nearest pivot and their distance to it.  A
page's vectors hang below its pivot in leaves, each with a pivot of its own, the
radius that covers its vectors, and the distance to the page's pivot.  Every leaf is
written as one row.

Queries come in blocks of neighbours, of bounded size.  Each query first visits the leaf
that could hold its best inner product, then neighbours visit the others together, the
most promising first.  The triangle inequality
with the stored distances rules out leaves, and the nearest and farthest vectors of
a leaf, before any distance to them is computed; one matrix product scores the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citespark.functions.ranking import global_rank
from citespark.session import materialize

SCALE = 256
PIVOTS = 512  # sampled vectors that pages are built around, at most
RINGS = 64  # steps of distance to a pivot, by which its vectors are dealt to pages
PAGE_VECTORS = 2048
LEAF_VECTORS = 256
BLOCK_BYTES = 16 << 20  # of query vectors that every task gets at once
RANKED_TOGETHER = 100_000  # queries that one task sorts
NEIGHBOURS = 1024  # queries of a block that visit leaves together

_LEAF = (
    "page int, page_pivot array<double>, pivot array<double>, parent_distance double, radius double, largest double, "
    "ids array<bigint>, distances array<double>, vectors array<double>"
)
_FOUND = "query bigint, query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length, without nulls, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(column), -1)


def leaves_of(ids: np.ndarray, vectors: np.ndarray) -> list[dict]:
    """The leaves of a page (a vector a row), each with its vectors by distance to its pivot."""
    page_pivot = vectors[0]
    near = np.linalg.norm(vectors - page_pivot, axis=1)
    pivots, nearest = [page_pivot], np.zeros(len(ids), int)
    while len(pivots) * LEAF_VECTORS < len(ids) and near.max() > 0:
        pivots.append(vectors[near.argmax()])
        here = np.linalg.norm(vectors - pivots[-1], axis=1)
        nearest[here < near] = len(pivots) - 1
        near = np.minimum(near, here)
    leaves = []
    for i in np.unique(nearest):
        rows = np.flatnonzero(nearest == i)
        rows = rows[near[rows].argsort(kind="stable")]
        leaves.append({
            "page_pivot": page_pivot,
            "pivot": pivots[i],
            "parent_distance": float(np.linalg.norm(pivots[i] - page_pivot)),
            "radius": float(near[rows[-1]]),
            "largest": float(np.square(vectors[rows]).sum(axis=1).max()),
            "ids": ids[rows],
            "distances": near[rows],
            "vectors": vectors[rows].ravel(),
        })
    return leaves


class Neighbours:
    """Queries that lie near each other, with the ``k`` best scores of each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray, k: int):
        self.ids, self.vectors, self.floors, self.k = ids, vectors, floors.copy(), k
        self.squares = np.square(vectors).sum(axis=1)
        self.best_scores = np.full((len(ids), k), -np.inf)
        self.best_ids = np.zeros((len(ids), k), np.int64)
        self.scored = 0

    def _most(self, gaps: np.ndarray, largest: np.ndarray | float, rows: np.ndarray | slice) -> np.ndarray:
        """What the inner product with a vector at least ``gaps`` away can reach, with a margin for rounding."""
        squares = self.squares[rows].reshape(-1, *[1] * (gaps.ndim - 1))
        total = squares + largest
        return (total - np.square(np.maximum(gaps, 0))) / 2 + 1e-9 * total + 1e-6

    def _distances(self, points: np.ndarray) -> np.ndarray:
        """From every query to each of ``points``."""
        squares = self.squares[:, None] + np.square(points).sum(axis=1) - 2 * self.vectors @ points.T
        return np.sqrt(np.maximum(squares, 0))

    def visit(self, leaves: pa.RecordBatch) -> None:
        """Take in all vectors of ``leaves`` that can be among the best of a query."""
        pages, page_of = np.unique(leaves["page"].to_numpy(), return_index=True)
        to_page = self._distances(_matrix(leaves["page_pivot"].take(pa.array(page_of))))
        to_page = to_page[:, np.searchsorted(pages, leaves["page"].to_numpy())]
        parent, radius, largest = (leaves[c].to_numpy() for c in ("parent_distance", "radius", "largest"))
        everyone = slice(None)
        can_win = self._most(np.abs(to_page - parent) - radius, largest, everyone) >= self.floors[:, None]
        near = np.flatnonzero(can_win.any(axis=0))
        if len(near) == 0:
            return
        to_leaf = self._distances(_matrix(leaves["pivot"].take(pa.array(near))))
        reach = self._most(to_leaf - radius[near], largest[near], everyone)
        favourite = reach.argmax(axis=1)
        best_first = (-reach.max(axis=0)).argsort(kind="stable").tolist()
        for own, i in [(own, i) for own in (True, False) for i in best_first]:
            asking = np.flatnonzero((reach[:, i] >= self.floors) & ((favourite == i) == own))
            if len(asking):
                self._score(leaves.slice(near[i], 1), asking, to_leaf[asking, i], largest[near[i]])

    def _score(self, leaf: pa.RecordBatch, asking: np.ndarray, distance: np.ndarray, largest: float) -> None:
        distances = leaf["distances"].flatten().to_numpy()
        total = self.squares[asking] + largest
        gap = np.sqrt(np.maximum(total * (1 + 1e-9) + 1e-3 - 2 * self.floors[asking], 0))
        first, end = np.searchsorted(distances, [(distance - gap).min(), (distance + gap).max()])
        end = min(end + 1, len(distances))
        first = max(first - 1, 0)
        ids = leaf["ids"].flatten().to_numpy()[first:end]
        vectors = leaf["vectors"].flatten().to_numpy().reshape(len(distances), -1)[first:end]
        scores = self.vectors[asking] @ vectors.T
        self.scored += scores.size
        query, vector = np.nonzero(scores >= self.floors[asking, None])
        other = ids[vector] != self.ids[asking[query]]
        query, vector = query[other], vector[other]
        self._keep_best(asking[query], scores[query, vector], ids[vector])

    def _keep_best(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        changed = np.unique(queries)
        queries = np.concatenate([np.repeat(changed, self.k), queries])
        scores = np.concatenate([self.best_scores[changed].ravel(), scores])
        ids = np.concatenate([self.best_ids[changed].ravel(), ids])
        order = np.lexsort((ids, -scores, queries))
        kept = order[np.searchsorted(queries[order], changed)[:, None] + np.arange(self.k)]
        self.best_scores[changed], self.best_ids[changed] = scores[kept], ids[kept]
        self.floors[changed] = np.maximum(self.floors[changed], self.best_scores[changed, -1])


def _whole_numbers(vector: F.Column) -> F.Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))


def nearest_vectors(vectors: DataFrame, queries: F.Column, k: int = 5) -> DataFrame:
    """For each row of ``vectors`` that ``queries`` selects, the ``k`` other rows with the
    largest inner product of the components floor(256 * x).

    Reads vec_id and embedding; returns query_id, rank (from 1), vec_id and score,
    ties to the smaller vec_id, fewer than ``k`` rows if there are fewer others.
    Rows whose id or vector is null, or holds a null or non-finite component,
    take no part; vectors are compared with those of their own length.  Rows that
    share a query's vec_id count as the query itself, and repeated query rows are
    answered once.  The written leaves are read once for each block of queries.
    How many vectors the distances rule out depends on how they cluster: where all
    lie about equally far apart, nearly every one is scored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint"),
        _whole_numbers(F.col("embedding")).alias("vector"),
        F.size("embedding").alias("width"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
    )
    rows = materialize(rows.where("width > 0"), "nearest-vectors")
    widths = rows.groupBy("width").agg(F.count("*").alias("n"), F.count_if("asks").alias("asked")).orderBy("width").collect()
    found = [part for w in widths if w["asked"] for part in _of_one_width(rows.where(F.col("width") == w["width"]), *w, k)]
    if not found:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("width", "query", "query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _of_one_width(rows: DataFrame, width: int, n: int, n_asked: int, k: int) -> list[DataFrame]:
    """The best vectors that each task found for each query, a table for each block of queries."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vec_id", "vector").toArrow()
    sample_ids, sampled = sample["vec_id"].to_numpy(), _matrix(sample["vector"])
    pivots = sampled[: max(1, n // PAGE_VECTORS)]

    @F.arrow_udf("struct<pivot int, distance double>")
    def nearest_pivot(vector: pa.Array) -> pa.Array:
        x = _matrix(vector)
        squares = np.square(pivots).sum(axis=1) - 2 * x @ pivots.T
        nearest = squares.argmin(axis=1)
        distance = np.linalg.norm(x - pivots[nearest], axis=1)
        return pa.StructArray.from_arrays([pa.array(nearest, pa.int32()), pa.array(distance)], ["pivot", "distance"])

    @F.arrow_udf("double")
    def least_score(vec_id: pa.Array, vector: pa.Array) -> pa.Array:
        """The k-th best score among the sampled vectors: what a vector must reach to matter."""
        scores = _matrix(vector) @ sampled.T
        scores[vec_id.to_numpy()[:, None] == sample_ids[None, :]] = -np.inf
        return pa.array(np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf))

    dealt = materialize(rows.withColumn("near", nearest_pivot("vector")).select("*", "near.*").drop("near"), "nearest-dealt")
    asked = dealt.where("asks").select("pivot", "vec_id", "vector").distinct()
    asked = global_rank(asked, [F.col("pivot"), F.col("vec_id"), F.col("vector")], "query", 1 + n_asked // RANKED_TOGETHER, rank_type="long")
    in_block = max(1, BLOCK_BYTES // (8 * width))
    block = F.floor((F.col("query") - 1) / in_block).alias("block")
    asked = materialize(asked.select(block, "query", "vec_id", "vector", least_score("vec_id", "vector").alias("floor")), "nearest-queries")
    last = asked.agg(F.max("block")).first()[0]
    leaves = materialize(_leaves(dealt), "nearest-leaves")
    found = []
    for number in range(last + 1):
        queries = asked.where(F.col("block") == number).orderBy("query").drop("block").toArrow()
        best = leaves.mapInArrow(_search(queries, k), _FOUND).withColumn("width", F.lit(width))
        found.append(materialize(best, "nearest-found"))
    return found


def _leaves(dealt: DataFrame) -> DataFrame:
    """A row for each leaf of each page.  Rings of few vectors share a page; one of many,
    or of many equal ones, gets as many pages as it takes."""
    reach = dealt.agg(F.max("distance")).first()[0] or 1.0
    ring = F.least(F.floor(F.col("distance") / reach * RINGS), F.lit(RINGS - 1)).cast("int")
    dealt = dealt.withColumn("ring", ring)
    plan, pages, room, last = [], 0, 0, None
    for r in dealt.groupBy("pivot", "ring").count().orderBy("pivot", "ring").collect():
        if r["pivot"] != last or r["count"] > room:
            taken = -(-r["count"] // PAGE_VECTORS)
            pages, room, last = pages + taken, taken * PAGE_VECTORS if taken == 1 else 0, r["pivot"]
            plan.append((r["pivot"], r["ring"], pages - taken, taken))
        else:
            plan.append((r["pivot"], r["ring"], pages - 1, 1))
        room -= r["count"]
    spark = dealt.sparkSession
    places = F.broadcast(spark.createDataFrame(plan, "pivot int, ring int, first int, taken int"))
    page = (F.col("first") + F.floor(F.rand(7) * F.col("taken"))).cast("int").alias("page")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, ids, vectors in _pages(batches):
            yield pa.RecordBatch.from_pylist([{"page": number, **leaf} for leaf in leaves_of(ids, vectors)], _leaf_schema())

    paged = dealt.join(places, ["pivot", "ring"]).select(page, "vec_id", "vector")
    return paged.repartition("page").sortWithinPartitions("page").mapInArrow(build, _LEAF)


def _leaf_schema() -> pa.Schema:
    numbers = pa.list_(pa.float64())
    return pa.schema([
        ("page", pa.int32()), ("page_pivot", numbers), ("pivot", numbers), ("parent_distance", pa.float64()), ("radius", pa.float64()),
        ("largest", pa.float64()), ("ids", pa.list_(pa.int64())), ("distances", numbers), ("vectors", numbers),
    ])


def _pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The ids and vectors of each page, from rows sorted by page."""
    page, held = None, []
    for batch in batches:
        numbers = batch["page"].to_numpy()
        cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and numbers[a] != page:
                yield page, *map(np.concatenate, zip(*held, strict=True))
                held = []
            page = int(numbers[a])
            held.append((batch["vec_id"].to_numpy()[a:b], _matrix(batch["vector"].slice(a, b - a))))
    if held:
        yield page, *map(np.concatenate, zip(*held, strict=True))


def _search(queries: pa.Table, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    numbers, ids, floors = (queries[c].to_numpy() for c in ("query", "vec_id", "floor"))
    vectors = _matrix(queries["vector"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = range(0, len(ids), NEIGHBOURS)
        groups = [Neighbours(*(x[i : i + NEIGHBOURS] for x in (ids, vectors, floors)), k) for i in starts]
        for leaves in batches:
            if leaves.num_rows:
                for group in groups:
                    group.visit(leaves)
        for start, group in zip(starts, groups, strict=True):
            query, place = np.nonzero(group.best_scores > -np.inf)
            columns = [numbers[start + query], group.ids[query], group.best_ids[query, place], group.best_scores[query, place].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "query_id", "vec_id", "score"])

    return search
