"""Set phrases of each language, found by counting phrases of all lengths in the same cyclic scans.

The texts are dealt over a few shards, which are scanned in a circle. A phrase is counted from
the moment that both its parts, all words but the last and all but the first, have reached the
threshold in what was scanned so far; it is done after one full circle. So longer phrases need
not wait for the end of a scan for shorter ones, and phrases with a rare part are never counted.

Workers know the parts that reached the threshold by a table with one byte per slot: the scan in
which a part with that slot first did. Parts may share a slot; then some phrases are counted that
need not be, and dropped in the end. All counts are exact.

Null texts are empty, and a null language is `und`. Repeated rows count as often as they occur.
An empty table has no phrases.
"""

from __future__ import annotations

import itertools
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.common import in_slices, written
from strata.sources.tables import read_table

LONGEST = 4
#: A phrase is its words' hashes, with 0 for missing ones.
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
SHARDS = 3
#: Slots for phrases that reached the threshold; a byte each in every worker. More slots save work with more phrases.
SLOTS = 1 << 24
NEVER = 255
#: Words that a worker holds before it passes them on.
HELD = 1 << 20
#: A-Z in lower case, signs between pieces as line feeds, tabs as spaces.
SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
COUNTS = ", ".join(f"{w} long" for w in WORDS) + ", since int, n long"


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _pages(lang: str, ids: list[np.ndarray], words: dict[bytes, int], shard: int) -> pa.RecordBatch:
    """One row with the words of many texts, as numbers from 1, and 0 between pieces; and how often each word occurs."""
    numbers = np.concatenate(ids)
    numbers = numbers[numbers > 0] - 1
    seed = xxh3_64_intdigest(lang.encode())
    names = list(words)[2:]
    hashes = np.fromiter((xxh3_64_intdigest(word, seed) or 1 for word in names), np.uint64, len(names)).view(np.int64)
    n = np.bincount(numbers, minlength=len(names) + 1)[1:]
    known = pa.StructArray.from_arrays([pa.array(hashes), pa.array(names, pa.binary()).view(pa.string()), pa.array(n, pa.int64())], names=["w", "word", "n"])
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), pa.array([_signed(seed)]), pa.array([shard], pa.int32()), pa.array([int(n.sum())]), pa.array([numbers.astype("<i4").tobytes()], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), known)],
        names=["lang", "tongue", "shard", "size", "ids", "words"])


def numbered_words(docs: DataFrame, text: str = "text", lang: str = "lang", shards: int = SHARDS, held: int = HELD) -> DataFrame:
    """The words of all texts, about `held` words of one language a row, dealt over shards."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, turn = 0, TaskContext.get().partitionId()
        ids: dict[str, list[np.ndarray]] = defaultdict(list)
        words: dict[str, dict[bytes, int]] = {}
        for batch in itertools.chain(in_slices(batches, 200), [None]):
            if ids and (batch is None or size > held):
                for name, found in ids.items():
                    yield _pages(name, found, words[name], turn % shards)
                    turn += 1
                ids.clear(), words.clear()
                size = 0
            for name, content in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()) if batch else ():
                if name not in words:
                    words[name] = defaultdict(itertools.count(2).__next__, {b"": 0, b"\n": 1})
                parts = content.translate(SIGNS).replace(b"\n", b" \n ").split(b" ")
                ids[name].append(np.fromiter(itertools.chain(map(words[name].__getitem__, parts), [1]), np.int64, len(parts) + 1))
                size += len(parts)

    rows = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(number, "lang string, tongue long, shard int, size long, ids binary, words array<struct<w:long,word:string,n:long>>")


def _slot(words: list, slots: int):
    """The slot of a phrase, for columns and for arrays of hashes."""
    if isinstance(words[0], Column):
        mixed = words[0]
        for k, word in enumerate(words[1:], 1):
            mixed = mixed.bitwiseXOR(F.shiftrightunsigned(word, 8 * k))
        return mixed.bitwiseAND(F.lit(slots - 1))
    mixed = words[0].copy()
    for k, word in enumerate(words[1:], 1):
        mixed ^= word >> np.uint64(8 * k)
    return mixed & np.uint64(slots - 1)


def _counted(pages: DataFrame, since: np.ndarray, step: int, shards: int) -> DataFrame:
    """Counts the phrases of some pages whose parts reached the threshold within the last circle."""

    slots, packed = len(since), zlib.compress(since.tobytes(), 1)  # most slots are empty

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = np.frombuffer(zlib.decompress(packed), np.uint8)
        for batch in batches:
            for data, known in zip(batch["ids"], batch["w"]):
                ids = np.frombuffer(data.as_buffer(), "<i4").astype(np.int64)
                hashes = np.append(np.uint64(0), known.values.to_numpy().view(np.uint64))
                words = hashes[ids]
                for length in range(2, LONGEST + 1):
                    n = len(ids) - length + 1
                    if n < 1:
                        break
                    whole = ids[:n] > 0
                    for k in range(1, length):
                        whole &= ids[k : k + n] > 0
                    at = np.flatnonzero(whole)
                    part = since[_slot([words[k : len(words) - length + 2 + k] for k in range(length - 1)], slots)]
                    later = np.maximum(part[at], part[at + 1])
                    active = (later < step) & (later >= step - shards)
                    at, later = at[active], later[active]
                    if not len(at):
                        continue
                    code = ids[at] << 32 | ids[at + 1]
                    if length > 2:  # pairs are numbered, so that a phrase still fits a number
                        last = ids[at + 2] if length == 3 else np.unique(ids[at + 2] << 32 | ids[at + 3], return_inverse=True)[1]
                        code = np.unique(code, return_inverse=True)[1] << 32 | last
                    _, first, times = np.unique(code, return_index=True, return_counts=True)
                    at = at[first]
                    columns = [words[at + k].view(np.int64) if k < length else np.zeros(len(at), np.int64) for k in range(LONGEST)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(later[first].astype(np.int32)), pa.array(times)], names=[*WORDS, "since", "n"])

    return pages.select("ids", F.col("words.w").alias("w")).mapInArrow(count, COUNTS)


def _slots_of(phrases: DataFrame, words: list[str], slots: int) -> np.ndarray:
    """Which slots the phrases take: at most a bit per slot reaches the driver."""
    slot = _slot([F.col(w) for w in words], slots)
    found = phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("at")).agg(F.bitmap_construct_agg(F.col("slot") % (1 << 15)).alias("bits")).collect()
    taken = np.zeros(slots, bool)
    for row in found:
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        taken[row["at"] << 15 :][: len(bits)] = bits[: slots - (row["at"] << 15)]
    return taken


def frequent_phrases(pages: DataFrame, least: int, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """All phrases of 2 to 4 words that occur at least so often: w1 to w4 and n."""
    since = np.full(slots, NEVER, np.uint8)
    done, counts = [pages.sparkSession.createDataFrame([], COUNTS)], None
    for step in range(LONGEST * shards):
        reached = np.zeros(slots, bool)
        if ((since < step) & (since >= max(step - shards, 0))).any():
            new = _counted(pages.where(F.col("shard") == step % shards), since, step, shards)
            if counts is not None:
                new = counts.where(F.col("since") >= step - shards).unionByName(new)
            counts = written(new.groupBy(*WORDS, "since").agg(F.sum("n").alias("n")), "phrase-counts")
            enough = counts.where(F.col("n") >= least)
            done.append(enough.where(F.col("since") == step - shards))
            for length in range(2, LONGEST):
                reached |= _slots_of(enough.where((F.col(WORDS[length - 1]) != 0) & (F.col(WORDS[length]) == 0)), WORDS[:length], slots)
        elif step >= shards:
            break
        if step < shards:
            words = pages.where(F.col("shard") <= step).select(F.explode("words").alias("x")).groupBy("x.w").agg(F.sum("x.n").alias("n"))
            reached |= _slots_of(words.where(F.col("n") >= least), ["w"], slots)
        since[reached & (since == NEVER)] = step
    found = done[0]
    for table in done[1:]:
        found = found.unionByName(table)
    return found.drop("since")


def _parts(first: int, last: int) -> list[Column]:
    """Three columns for the words from one place to another."""
    return [F.col(WORDS[k]) if k < last else F.lit(0).cast("long") for k in range(first, first + LONGEST - 1)]


def _part(first: int, last: int) -> Column:
    return F.struct(*[c.alias(f"p{k}") for k, c in enumerate(_parts(first, last), 1)])


def _length() -> Column:
    return F.when(F.col(WORDS[2]) == 0, 2).when(F.col(WORDS[3]) == 0, 3).otherwise(4)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: int = 80, text: str = "text", lang: str = "lang", held: int = HELD) -> DataFrame:
    """Each language's `top` phrases by how seldom their parts stand alone.

    A phrase occurs `a` times. It is cut where that tells least: its parts occur `l` and `r`
    times, and its score is 2,000,000 a / (l + r), rounded down. Phrases are left out that stand
    inside a longer one at least `inside` percent of the time. `n` counts the language's words.
    """
    pages = written(numbered_words(docs, text, lang, held=held), "phrase-pages")
    phrases = written(frequent_phrases(pages, least).withColumnRenamed("n", "a"), "phrases")
    words = pages.select("tongue", F.explode("words").alias("x")).groupBy("tongue", "x.w", "x.word").agg(F.sum("x.n").alias("n"))
    words = written(words.where(F.col("n") >= least), "phrase-words")
    zero = F.lit(0).cast("long")
    totals = words.select(F.col("w").alias("p1"), zero.alias("p2"), zero.alias("p3"), "n", "tongue").unionByName(
        phrases.where(F.col(WORDS[3]) == 0).select(F.col("w1").alias("p1"), F.col("w2").alias("p2"), F.col("w3").alias("p3"), F.col("a").alias("n"), F.lit(None).cast("long").alias("tongue")))

    longer = F.flatten(F.array(*[
        F.when(_length() == length, F.array(*[_part(i, i + size) for size in range(2, length) for i in range(length - size + 1)])).otherwise(F.array().cast("array<struct<p1:long,p2:long,p3:long>>"))
        for length in (3, 4)]))
    covers = phrases.where(F.col(WORDS[2]) != 0).select("a", F.explode(longer).alias("p")).groupBy("p.p1", "p.p2", "p.p3").agg(F.max("a").alias("most"))
    same = (F.col(WORDS[0]) == F.col("p1")) & (F.col(WORDS[1]) == F.col("p2")) & (F.col(WORDS[2]) == F.col("p3")) & (F.col(WORDS[3]) == 0)
    kept = phrases.join(covers, same & (F.col("most") * 100 >= F.col("a") * inside), "left_anti")

    cuts = F.flatten(F.array(*[
        F.when(_length() > k, F.array(F.struct(F.lit(2 * k).alias("of"), _part(0, k).alias("p")), F.struct(F.lit(2 * k + 1).alias("of"), F.when(_length() == 2, _part(k, 2)).when(_length() == 3, _part(k, 3)).otherwise(_part(k, 4)).alias("p"))))
        .otherwise(F.array().cast("array<struct<of:int,p:struct<p1:long,p2:long,p3:long>>>"))
        for k in range(1, LONGEST)]))
    parts = kept.select(*WORDS, "a", F.explode(cuts).alias("c")).select(*WORDS, "a", "c.of", "c.p.*").join(totals, ["p1", "p2", "p3"])
    found = parts.groupBy(*WORDS, "a").agg(F.max("tongue").alias("tongue"), *[F.max(F.when(F.col("of") == k, F.col("n"))).alias(f"n{k}") for k in range(2, 2 * LONGEST)])
    score = lambda k: F.expr(f"cast(2000000 as decimal(20, 0)) * a div (n{2 * k} + n{2 * k + 1})")
    cut = F.array_min(F.filter(F.array(*[F.struct(score(k).alias("score"), F.lit(k).alias("k"), F.col(f"n{2 * k}").alias("l"), F.col(f"n{2 * k + 1}").alias("r")) for k in range(1, LONGEST)]), lambda c: c["score"].isNotNull()))
    order = [F.desc("score"), F.desc("a")]
    best = found.select(*WORDS, "a", "tongue", cut.alias("cut")).select(*WORDS, "a", "tongue", "cut.score", "cut.l", "cut.r")
    best = best.withColumn("rank", F.rank().over(Window.partitionBy("tongue").orderBy(*order))).where(F.col("rank") <= top)  # with all ties

    spelled = best.select("*", F.posexplode(F.filter(F.array(*WORDS), lambda w: w != 0)).alias("at", "w")).join(words.select("w", "word"), "w")
    spelled = spelled.groupBy(*WORDS, "a", "tongue", "score", "l", "r").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.withColumn("phrase", F.array_join("words.word", " "))
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("tongue").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    sizes = pages.groupBy("tongue", "lang").agg(F.sum("size").alias("n"))
    return ranked.join(sizes, "tongue").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents."""
    return collocations(read_table(spark, folder, "documents"))
