"""Pack tokenised documents into training sequences of a fixed length.

The plan is made over counts, not documents: best fit decreasing on the
histogram of piece lengths (at most ``capacity`` distinct values, whatever the
number of documents) says which ranks of each length go to which sequences.
Pieces are then numbered within their length and look their place up by joining
on length and rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citespark.llm.numbering import numbered
from citespark.session import materialize

CAPACITY = 4096
END_ID = 1
RANK_BLOCK = 65536  # ranks that share a join key
WORD_CACHE = 400_000  # words whose ids a task keeps

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLAN_SCHEMA = (
    "length bigint, rank_from bigint, rank_to bigint, sequence_from bigint, per_sequence bigint, offset_from bigint"
)


class WordEncoder(dict):
    """Token ids (little-endian unsigned 32-bit) by white-space separated word.

    For tokenizers that split texts at white space and into letters, digits and
    other signs before merging bytes: the ids of a text are then those of its
    words in turn, and a frequent word is merged once per task."""

    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    # str.split takes these for white space; the tokenizer doesn't.
    SEPARATORS = "\x1c\x1d\x1e\x1f"

    def __init__(self, tokenizer_json: str, most_words: int = WORD_CACHE):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.most_words = most_words
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.normalize = self.tokenizer.model, self.tokenizer.normalizer.normalize_str
        self.to_byte_signs = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.parts: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most_words:
            self.clear()
        plain = word.lower() if word.isascii() else self.normalize(word)
        ids = self[word] = b"".join([self.parts.get(p) or self.merge(p) for p in self.PARTS.findall(plain)])
        return ids

    def merge(self, part: str) -> bytes:
        if len(self.parts) >= self.most_words:
            self.parts.clear()
        signs = part if part.isascii() and part.isprintable() else self.to_byte_signs(part)[0][0]
        ids = self.parts[part] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(signs)])
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.SEPARATORS) or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join([i.to_bytes(4, "little") for i in ids])
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[int, WordEncoder] = {}


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, task_words: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The token ids of every whole text, ended by ``END_ID`` and cut into pieces
    of ``capacity`` ids; only the last piece of a document may be shorter.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids and the columns ``keep`` of ``docs``.  A null text counts as empty:
    one piece with the end id.

    A Python worker keeps the ids of up to ``WORD_CACHE`` words for its later tasks, some
    90 MB.  With ``task_words`` it keeps that many and frees them after each task, which
    costs about a third more time and leaves the memory to later stages.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end, step = END_ID.to_bytes(4, "little"), 4 * capacity
    keep = list(keep)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if task_words:
            encoder = WordEncoder(shared.value, task_words)
        else:
            key = hash(shared.value)
            encoder = _encoders.get(key) or _encoders.setdefault(key, WordEncoder(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows, row_of = [], []
                for row, (doc_id, text) in enumerate(zip(part["doc_id"].to_pylist(), part["text"], strict=True)):
                    ids = encoder.encode(text.as_py() or "") + end
                    cuts = [ids[s : s + step] for s in range(0, len(ids), step)]
                    rows += [(doc_id, i, i * capacity, len(cut) // 4, cut) for i, cut in enumerate(cuts)]
                    row_of += [row] * len(cuts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)]
                    + [part[name].take(pa.array(row_of)) for name in keep],
                    ["doc_id", "piece", "start", "length", "ids", *keep],
                )

    schema = StructType([*StructType.fromDDL(PIECE_SCHEMA), *docs.select(*keep).schema])
    return docs.select(F.col("doc_id").cast("bigint"), "text", *keep).mapInArrow(encode, schema)


PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, ...]]:
    """Best fit decreasing over counts: rows of ``PLAN_SCHEMA``.

    Ranks [rank_from, rank_to) of a length fill consecutive sequences from
    ``sequence_from`` on, ``per_sequence`` pieces in each, from ``offset_from``.
    Sequences with equal room are handled as one range, so the work depends on
    the number of distinct lengths only.
    """
    plan: list[tuple[int, ...]] = []
    ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence, number
    rooms: list[int] = []  # sorted
    sequences = 0

    def give_back(room: int, first: int, n: int) -> None:
        if room and n:
            if not ranges[room]:
                insort(rooms, room)
            ranges[room].append((first, n))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = ranges[room].pop()
                if not ranges[room]:
                    rooms.pop(at)
            else:
                room, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(room // length, left)
            filled = min(n, left // each)
            plan.append((length, rank, rank + filled * each, first, each, capacity - room))
            give_back(room - each * length, first, filled)
            give_back(room, first + filled, n - filled)
            rank += filled * each
            left -= filled * each
    return plan


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with doc_id, piece and length.

    ``pieces`` is read several times and should be a written table.  A length
    that a third of all pieces share is numbered in as many parts as there are
    shuffle partitions.
    """
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_sequences(histogram, capacity), PLAN_SCHEMA).withColumn(
        "_block",
        F.explode(F.sequence(F.floor(F.col("rank_from") / RANK_BLOCK), F.floor((F.col("rank_to") - 1) / RANK_BLOCK))),
    )
    ranked = numbered(pieces, "length", ["doc_id", "piece"], "_rank").withColumn("_block", F.floor(F.col("_rank") / RANK_BLOCK))
    within = F.col("_rank") - F.col("rank_from")
    return (
        ranked.join(plan, ["length", "_block"])
        .where((F.col("_rank") >= F.col("rank_from")) & (F.col("_rank") < F.col("rank_to")))
        .select(
            *[ranked[c] for c in pieces.columns],
            (F.col("sequence_from") + F.floor(within / F.col("per_sequence"))).cast("bigint").alias("sequence_id"),
            (F.col("offset_from") + F.pmod(within, F.col("per_sequence")) * F.col("length")).cast("bigint").alias("offset"),
        )
    )


def place_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, task_words: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Where whole documents go in as few sequences of ``capacity`` tokens as best fit finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (of the
    ids as little-endian unsigned 32-bit numbers), the columns ``keep``, sequence_id
    and offset.  Empty and null texts take one place, for their end id; repeated rows
    are packed as often as they occur; no rows give no sequences.  ``task_words``:
    see ``token_pieces``.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, task_words, keep).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *keep
    )
    return place_pieces(materialize(pieces, "packing-pieces"), capacity)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, task_words: int | None = None) -> DataFrame:
    """The sequences of ``place_documents`` with their contents: every piece with its
    place and, in ``ids``, its tokens as little-endian unsigned 32-bit numbers.

    The pieces of a sequence in order of ``offset`` are its tokens, without gaps.
    Texts are encoded once to plan and again to fill the places, since ids take over
    twice the room of the stored text: so none are stored or shuffled.  ``docs`` is
    read twice and should be a written table; its other columns are ignored.
    """
    same = F.concat_ws(" ", F.col("doc_id").cast("string"), F.md5("text"))  # rows with equal pieces
    keyed = docs.select("doc_id", "text", same.alias("_same"))
    placed = place_documents(keyed, tokenizer_path, capacity, task_words, ["_same"])
    place = F.struct("piece", "ids_crc32", "sequence_id", "offset")
    places = placed.groupBy("_same").agg(F.collect_list(place).alias("_places"))
    texts = keyed.dropDuplicates(["_same"]).join(places, "_same")
    pieces = token_pieces(texts, tokenizer_path, capacity, task_words, ["_places"])
    own = F.filter("_places", lambda p: p["piece"] == F.col("piece"))
    return pieces.withColumn("_place", F.explode(own)).select(
        "doc_id", "piece", "start", "length", "_place.ids_crc32", "_place.sequence_id", "_place.offset", "ids"
    )
