"""Best-fit packing of tokenized documents into sequences of bounded length.

Documents are planned by length, not one by one: a histogram says how many
pieces of each length there are, and best-fit places whole runs of equal pieces
at once, longest first. Each piece then finds its place by its rank among the
pieces of its length. The plan has at most a few rows per length, whatever the
number of documents.

A document is its token ids and an end id. Only documents longer than a sequence
are cut. A null text is an empty one: just the end id. Repeated rows are packed
as often as they occur. An empty table gives no sequences.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import in_slices, written
from strata.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
#: Pieces of a length are ranked in so many groups, so that a frequent length is spread over many tasks.
GROUPS = 1024
#: Words whose ids a worker keeps; when there are more, it goes on with those used since the last time.
REMEMBERED = 300_000
#: Words that it keeps between tasks: those it met first, which are the most frequent ones.
KEPT = 100_000
#: Signs at the end of a word, after a letter that stays one in lower case or a digit: the tokenizer splits there too.
LAST_SIGNS = re.compile(r"(?<=[0-9a-zA-ZÀ-ÖØ-öø-ÿ])[.,;:!?*%$#&|]+$")
#: Words that the tokenizer neither changes nor splits before it looks for tokens.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: The tokenizer writes the bytes from 0x80 to 0xA0, and 0xAD, as characters of its own.
BYTE_SIGNS = {byte: 0x122 + n for n, byte in enumerate(range(0x80, 0xA1))} | {0xAD: 0x143}


def _words(text: str) -> list[str]:
    """The text in parts that are tokenized on their own, A-Z in lower case."""
    if "<|" not in text:  # special tokens stay as they are
        text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return text.replace("\n", " ").split(" ")


class WordIds(dict):
    """Token ids of texts by a lower-case tokenizer that splits words from signs and drops white space.

    Maps each word to its ids, as little-endian 32-bit integers, and finds them when it is first
    asked: plain words by the tokenizer's model alone, which is several times faster.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.earlier.get(word)
        if found is None:
            if PLAIN.fullmatch(word):
                tokens = self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS))
                found = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            elif not word[-1].isalnum() and (signs := LAST_SIGNS.search(word)):
                found = self[word[: signs.start()]] + self[word[signs.start() :]]
            else:
                found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = found
        return found

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn."""
        for text in texts:
            if len(self) > REMEMBERED:
                self.earlier = dict(self)
                self.clear()
                self[""] = b""
            yield b"".join(map(self.__getitem__, _words(text)))

    def rest(self) -> None:
        """Frees the memory of rarer words, for whatever the worker does next."""
        kept = dict(itertools.islice(itertools.chain(self.earlier.items(), self.items()), KEPT))
        self.clear()
        self.update(kept)
        self[""] = b""
        self.earlier = {}


@functools.lru_cache(1)
def _word_ids(path: str) -> WordIds:
    """One for all tasks of a worker."""
    return WordIds(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start in its document, length, and ids as little-endian 32-bit integers.

    `turn` numbers the pieces of a task in a circle and spreads them over the ranking groups.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, turn = _word_ids(tokenizer), 0
        for part in in_slices(batches, 500):
            rows: list[tuple[int, int, int, int, bytes, int]] = []
            for k, found in enumerate(ids_of.of([text or "" for text in part["text"].to_pylist()])):
                ids = found + END_ID.to_bytes(4, "little")
                for start in range(0, len(ids) // 4, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((k, start // capacity, start, len(piece) // 4, piece, turn % GROUPS))
                    turn += 1
            if rows:
                of, number, start, length, data, turns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(of)), pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(data, pa.binary()), pa.array(turns, pa.int32())],
                    names=["doc_id", "piece", "start", "length", "ids", "turn"])
        ids_of.rest()

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary, turn int")


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best fit over counts, longest first.

    Each row places the pieces of one length from a rank on: (length, first rank, first sequence,
    pieces per sequence, offset). It holds until the next row of that length.
    """
    rows, sequences = [], 0
    open_at: dict[int, list[tuple[int, int]]] = {}  # free room: runs of sequences, as first and number
    rooms: list[int] = []

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if not open_at.get(room):
                heapq.heappush(rooms, room)
                open_at[room] = []
            open_at[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        small = []
        while left:
            while rooms and rooms[0] < length:
                small.append(heapq.heappop(rooms))
            if rooms:
                room = rooms[0]
                first, number = open_at[room].pop()
                if not open_at[room]:
                    heapq.heappop(rooms)
            else:
                room, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = room // length
            full = min(number, left // each)
            if full:
                rows.append((length, rank, first, each, capacity - room))
                leave(room - each * length, first, full)
                left, rank = left - full * each, rank + full * each
            if full < number and left:  # the last pieces do not fill a sequence
                rows.append((length, rank, first + full, left, capacity - room))
                leave(room - left * length, first + full, 1)
                full, rank, left = full + 1, rank + left, 0
            leave(room, first + full, number - full)
        for room in small:
            heapq.heappush(rooms, room)
    return rows


def assign(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Gives every piece a sequence_id and its offset there. `pieces` has length, turn and any other columns."""
    pieces = written(pieces, "pack-pieces")
    counts = written(pieces.groupBy("length", "turn").agg(F.count("*").alias("n")), "pack-counts")
    placed = plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    groups = Window.partitionBy("length").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("length").alias("_length"), F.col("turn").alias("_turn"), F.coalesce(F.sum("n").over(groups), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "turn").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("_rank", within).join(before, (F.col("length") == F.col("_length")) & (F.col("turn") == F.col("_turn")))
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    # One row per length, at most `capacity` of them, with the places in rank order.
    by_length: dict[int, list[tuple[int, int, int, int]]] = {}
    for length, *place in placed:
        by_length.setdefault(length, []).append(tuple(place))
    slots = pieces.sparkSession.createDataFrame(sorted(by_length.items()), "_of long, _places array<struct<rank:long,first:long,each:long,offset:long>>")
    place = F.element_at(F.filter("_places", lambda p: p["rank"] <= F.col("_rank")), -1)
    found = ranked.join(F.broadcast(slots), F.col("length") == F.col("_of")).withColumn("_place", place)
    nth = F.col("_rank") - F.col("_place.rank")
    return found.select(
        *[c for c in pieces.columns if c != "turn"], (F.col("_place.first") + F.floor(nth / F.col("_place.each"))).alias("sequence_id"),
        (F.col("_place.offset") + nth % F.col("_place.each") * F.col("length")).alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, length and the ids of all pieces in order. `packed` still has ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id", "length", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Packs documents; the ids themselves are reduced to their CRC-32."""
    pieces = tokenized_pieces(docs, tokenizer)
    return assign(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "turn"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents, tokenized with the word-piece vocabulary in the folder TOKENIZER_DIR unless a file is given."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
