"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Documents are sets of hashed five-word shingles.  A run splits all sets on the
shingle that each holds first under a random order: sets of similarity s stay
together with probability s.  Buckets that are still large are split again on
another order, small ones are compared pair by pair, and the whole is repeated
until a pair at the threshold has met with the target probability.

Equal sets are joined before the search and count as one; a bucket that
splitting doesn't shrink holds sets that are alike, and is compared exactly in
blocks by several tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citespark.llm.components import connected_components
from citespark.llm.groups import sorted_groups
from citespark.llm.words import hashed_words, mix, text_chunks
from citespark.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
BUCKET_SETS = 400  # sets compared in one task; larger buckets are split or cut into blocks
LEVELS = 3  # splits of a run

SET_SCHEMA = "doc_id bigint, set_key binary, shingles binary, tokens array<bigint>"


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which a pair at ``threshold`` has met with probability ``recall``,
    even where every run splits its bucket ``LEVELS`` times."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**LEVELS))


def shingle_sets(texts: list[bytes | None], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct shingle hashes (sorted, 32 bits) of each text.

    A text of fewer than ``width`` words is one shingle; without words, none."""
    words = hashed_words(texts)
    n = len(words.hashes)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    rolling = sum(padded[k : k + n] * factors[k] for k in range(width))
    rolling = mix(rolling) >> np.uint64(32)
    sets = []
    for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - first >= width:
            sets.append(np.unique(rolling[first : end - width + 1].astype(np.uint32)))
        elif end > first:
            whole = (words.hashes[first:end] * factors[: end - first]).sum(dtype=np.uint64, keepdims=True)
            sets.append((mix(whole) >> np.uint64(32)).astype(np.uint32))
        else:
            sets.append(np.empty(0, np.uint32))
    return sets


def sampled_tokens(sets: list[np.ndarray], orders: int) -> np.ndarray:
    """For each set (none empty) the shingle that comes first in each random order."""
    flat = np.concatenate(sets).astype(np.uint64)
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    seeds = mix(np.arange(1, 2 * orders + 1, dtype=np.uint64))
    tokens = np.empty((len(sets), orders), np.int64)
    for k in range(orders):
        order = (flat * (seeds[2 * k] | np.uint64(1)) + seeds[2 * k + 1]) ^ (flat << np.uint64(31))
        tokens[:, k] = np.minimum.reduceat(order * np.uint64(0xBF58476D1CE4E5B9), at).view(np.int64)
    return tokens


def _set_rows(orders: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch["text"]):
                sets = shingle_sets(texts)
                full = [s for s in sets if len(s)]
                tokens = iter(sampled_tokens(full, orders).tolist() if full else [])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(texts)),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                        pa.array([next(tokens) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "set_key", "shingles", "tokens"],
                )

    return rows


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``threshold``: a square boolean matrix."""
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    flat = np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    shared = np.zeros(len(flat), bool)
    same = flat[1:] == flat[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    flat, owner = flat[shared], owner[shared]
    column = np.concatenate([[0], np.cumsum(flat[1:] != flat[:-1])]) if len(flat) else np.empty(0, np.int64)
    common = np.zeros((len(sets), len(sets)))
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        holds = np.zeros((len(sets), int(column[b - 1]) - start + 1), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    alike = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    np.fill_diagonal(alike, False)
    return alike


def _links(threshold: float):
    """Compare the sets of each block: links found here first, and a smaller linked set."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["leaf", "block_a", "block_b"]):
            if group.num_rows < 2:
                continue
            keys = group["set_key"].to_pylist()
            alike = similar_pairs([np.frombuffer(s, np.uint32) for s in group["shingles"].to_pylist()], threshold)
            if group["block_a"][0].as_py() != group["block_b"][0].as_py():
                side = group["block"].to_numpy()
                alike &= side[:, None] != side[None, :]
            if not alike.any():
                continue
            # A pair that met in an earlier run was counted there.
            run, leaves = group["run"][0].as_py(), np.array(group["leaves"].to_pylist(), np.int64)
            first = alike.copy()
            for r in range(run):
                first &= (leaves[:, None, r] != leaves[None, :, r]) | (leaves[:, None, r] == 0)
            counts = first.astype(np.float64) @ group["copies"].to_numpy().astype(np.float64)
            order = np.argsort(np.array(keys, object), kind="stable")
            rank = np.empty(len(keys), np.int64)
            rank[order] = np.arange(len(keys))
            root = rank.copy()
            while True:
                lower = np.minimum(root, np.where(alike, root[None, :], len(keys)).min(1))
                if (lower == root).all():
                    break
                root = lower
            linked = np.flatnonzero(alike.any(1)).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([keys[i] for i in linked], pa.binary()),
                    pa.array([keys[order[root[i]]] for i in linked], pa.binary()),
                    pa.array(counts[linked].astype(np.int64)),
                ],
                ["set_key", "root", "links"],
            )

    return links


def _members(sets: DataFrame, runs: int) -> DataFrame:
    """The buckets to compare: run, leaf, n (its sets) and set_key, with ``leaves``, the set's final bucket in
    every run (0: it was alone).  Buckets of one set are left out; of those with the same members in
    several runs, the earliest stays."""
    paths = sets.select("set_key", F.posexplode(F.slice("tokens", 1, runs)).alias("run", "token"))
    paths = paths.select("set_key", "run", F.xxhash64("run", "token").alias("leaf"), F.lit(None).cast("bigint").alias("parent_n"))
    members = [F.bit_xor(F.xxhash64(F.lit(seed), "set_key")) for seed in (1, 2)]
    walked, buckets = [], []
    for level in range(1, LEVELS + 1):
        paths = materialize(paths, "similar-paths")
        sizes = paths.groupBy("run", "leaf").agg(
            F.count("*").alias("n"), F.struct(*members).alias("members"), F.max("parent_n").alias("parent_n")
        )
        sizes = materialize(sizes.where("n > 1"), "similar-buckets")
        # A bucket that holds over half of its parent is of alike sets; splitting it further only loses pairs.
        final = F.lit(level == LEVELS) | (F.col("n") <= BUCKET_SETS) | F.coalesce(F.col("n") > F.col("parent_n") / 2, F.lit(False))
        walked.append(paths.select("run", "leaf", "set_key"))
        buckets.append(sizes.where(final).select("run", "leaf", "n", "members"))
        large = sizes.where(~final).select("run", "leaf", F.col("n").alias("parent_n"))
        if level == LEVELS or large.isEmpty():
            break
        token = F.element_at("tokens", F.lit(level * runs + 1) + F.col("run"))
        paths = (
            paths.select("run", "leaf", "set_key")
            .join(large, ["run", "leaf"])
            .join(sets.select("set_key", "tokens"), "set_key")
            .select("set_key", "run", F.xxhash64("leaf", token).alias("leaf"), "parent_n")
        )
    # Few rows stand for many sets here, so repeated buckets are found before their sets are joined.
    alike = reduce(DataFrame.union, buckets).groupBy("n", "members").agg(F.sort_array(F.collect_list(F.struct("run", "leaf"))).alias("alike"))
    marked = alike.select("n", F.posexplode("alike").alias("place", "bucket")).select("bucket.*", "n", (F.col("place") == 0).alias("kept"))
    of_set = (
        reduce(DataFrame.union, walked)
        .join(marked, ["run", "leaf"])
        .groupBy("set_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("run", "leaf"))).alias("by_run"),
            F.collect_list(F.when(F.col("kept"), F.struct("run", "leaf", "n"))).alias("kept"),
        )
    )
    leaves = F.array(*[F.coalesce(F.col("by_run")[r], F.lit(0)) for r in range(runs)])
    return of_set.select("set_key", leaves.alias("leaves"), F.explode("kept").alias("bucket")).select("bucket.*", "set_key", "leaves")


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """Classes of documents linked by a shingle similarity of at least ``threshold``.

    Returns one row per row of ``docs``: doc_id, class_id (the smallest doc_id
    that links lead to) and n_links (other rows at least that similar).  Texts
    that are null or have no word are linked to nothing and form a class each;
    repeated rows are links of one another.  Other columns are ignored.
    """
    runs = runs_for(threshold, recall)
    rows = materialize(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_set_rows(runs * LEVELS), SET_SCHEMA), "similar-sets"
    )
    classes = materialize(
        rows.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens")),
        "similar-classes",
    )
    members = materialize(_members(classes, runs), "similar-members")
    blocks = F.ceil(F.col("n") / BUCKET_SETS).cast("int")
    in_block = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    compared = (
        members.withColumn("block", in_block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"block_a": F.least("block", "other"), "block_b": F.greatest("block", "other")})
        .select("run", "leaf", "set_key", "leaves", "block", "block_a", "block_b")
    )
    texts = rows.where("set_key is not null").groupBy("set_key").agg(F.first("shingles").alias("shingles"), F.count("*").alias("copies"))
    needed = materialize(texts.join(members.select("set_key").distinct(), "set_key", "left_semi"), "similar-compared")
    links = materialize(
        compared.join(needed, "set_key")
        .repartition("leaf", "block_a", "block_b")
        .sortWithinPartitions("leaf", "block_a", "block_b")
        .mapInArrow(_links(threshold), "set_key binary, root binary, links bigint"),
        "similar-links",
    )
    components = connected_components(links.select(F.col("set_key").alias("a"), F.col("root").alias("b")))
    labelled = materialize(
        classes.select("set_key", "copies", "first_id")
        .join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("label", F.coalesce("label", "set_key")),
        "similar-labelled",
    )
    smallest = materialize(labelled.groupBy("label").agg(F.min("first_id").alias("class_id")), "similar-smallest")
    counted = links.groupBy("set_key").agg(F.sum("links").alias("links"))
    result = materialize(
        labelled.join(smallest, "label")
        .join(counted, "set_key", "left")
        .select("set_key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")),
        "similar-result",
    )
    return (
        rows.select("doc_id", "set_key")
        .join(result, "set_key", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def keep_one_per_class(docs: DataFrame, similar: DataFrame) -> DataFrame:
    """The documents with the smallest id of their class; of repeated rows, one."""
    first = similar.where("class_id <=> doc_id").select(F.col("doc_id").alias("first"))
    rows = docs.select(F.struct("*").alias("row")).join(first, F.col("row.doc_id").eqNullSafe(F.col("first")), "left_semi")
    return rows.select("row.*").dropDuplicates(["doc_id", "text"])
