"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts all words and pairs of neighbouring words of the training texts.
The counts are stored as sorted arrays of keys and values, one file per range of
keys, in the shared work folder; the workers that score texts map those files
into memory and look keys up by binary search. Nothing of the model passes
through the driver but the list of files and a few totals.

A text's tokens are its words, A-Z in lower case, and one end. Null and empty
texts have just the end. Repeated rows count as often as they occur. Words that
were never seen share one small probability. Without any training text every
token is unknown and all scores are those of a uniform guess.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.llm.common import in_fold, written
from strata.session import new_run_dir
from strata.sources.tables import read_table

#: Keys of the end of a text, and of the start as the word before the first.
END = np.int64(-1)
START_ID = np.int64((1 << 31) - 1)
#: Texts looked up together.
TOGETHER = 500
#: Keys in one file, which is what a task holds while it stores them.
STORED = 1 << 22


@dataclass
class Tokens:
    """The tokens of some texts, as places in `distinct`, the hashes of the words that occur; the end of a text is the first."""

    places: np.ndarray
    sizes: np.ndarray
    distinct: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes


def tokens(texts: list[bytes | None]) -> Tokens:
    known: defaultdict[bytes, int] = defaultdict(itertools.count(1).__next__)
    split = [(text or b"").lower().split() for text in texts]
    sizes = np.array([len(words) + 1 for words in split])
    places = itertools.chain.from_iterable(itertools.chain(map(known.__getitem__, words), (0,)) for words in split)
    places = np.fromiter(places, np.int64, sizes.sum())
    return Tokens(places, sizes, np.append(END, np.fromiter(map(xxh3_64_intdigest, known), np.uint64, len(known)).view(np.int64)))


@dataclass(frozen=True)
class SortedArrays:
    """Files of sorted int64 keys, each followed by float64 values, in the order of their keys."""

    files: tuple[tuple[int, int, str], ...]  # first key, number of keys, path
    columns: int

    @functools.cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum([0, *(n for _, n, _ in self.files)])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's position among all keys, -1 if it is missing, and its values, 0 if it is missing."""
        asked, back = np.unique(keys, return_inverse=True)
        at, values = np.full(len(asked), -1, np.int64), np.zeros((len(asked), self.columns))
        cuts = np.searchsorted(asked, [first for first, _, _ in self.files])
        for k, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(asked)])):
            if a < b:
                known, stored = _mapped(self.files[k][2], self.files[k][1], self.columns)
                place = np.minimum(np.searchsorted(known, asked[a:b]), len(known) - 1)
                hit = known[place] == asked[a:b]
                at[a:b] = np.where(hit, self._starts[k] + place, -1)
                values[a:b] = np.where(hit[:, None], stored[place], 0)
        return at[back], values[back]


    def at(self, places: np.ndarray) -> np.ndarray:
        """The values at positions among all keys, 0 for those below 0."""
        asked, back = np.unique(places, return_inverse=True)
        values = np.zeros((len(asked), self.columns))
        cuts = np.searchsorted(asked, self._starts)
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                values[a:b] = _mapped(self.files[k][2], self.files[k][1], self.columns)[1][asked[a:b] - self._starts[k]]
        return values[back]


@functools.lru_cache(4096)
def _mapped(path: str, n: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Maps a file into memory; from a store that cannot be mapped, reads it."""
    store, name = fs.FileSystem.from_uri(path)
    source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
    data = source.read_buffer()
    return np.frombuffer(data, np.int64, n), np.frombuffer(data, np.float32, n * columns, 8 * n).reshape(n, columns)


def store_sorted(table: DataFrame, label: str) -> SortedArrays:
    """Stores a table of unique long keys and numbers. A file that a lost task left is in no list and is never read."""
    key, *values = table.columns
    folder = new_run_dir(table.sparkSession, label)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def store(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = pa.Table.from_batches(rows)
        keys = found[key].to_numpy()
        files, name = fs.FileSystem.from_uri(folder)
        files.create_dir(name, recursive=True)
        name = f"{name}/{uuid.uuid4().hex}"
        with files.open_output_stream(name) as out:
            out.write(keys.astype(np.int64).tobytes())
            out.write(np.column_stack([found[v].to_numpy() for v in values]).astype(np.float32).tobytes())
        return pa.RecordBatch.from_pydict({"first": [int(keys[0])], "n": [len(keys)], "path": [f"{folder}/{name.rpartition('/')[2]}"]})

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= STORED:
                yield store(held)
                held = []
        if held:
            yield store(held)

    parts = table.repartitionByRange(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).sortWithinPartitions(key)
    return SortedArrays(tuple(sorted(tuple(r) for r in parts.mapInArrow(save, "first long, n long, path string").collect())), len(values))


def _discounts(table: DataFrame, count: str) -> list[float]:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    seen = {int(r[0]): r[1] for r in table.where(F.col(count) <= 4).groupBy(count).agg(F.count("*")).collect()}
    n = [seen.get(k, 0) for k in range(5)]
    if not all(n[1:]):
        return [0.0, 0.5, 0.75, 0.9]  # too few texts to tell
    y = n[1] / (n[1] + 2 * n[2])
    return [0.0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.1), k - 0.05) for k in (1, 2, 3))]


@dataclass(frozen=True)
class LanguageModel:
    words: SortedArrays  # hash: count; a word's id is its place here
    contexts: SortedArrays  # id: what follows it, with repeats; probability left for pairs not seen; probability by the number of words it follows
    pairs: SortedArrays  # id of the word before << 32 | id: count
    start: tuple[float, float]  # what the start of a text has in place of the first two of `contexts`
    pair_discounts: list[float]
    unseen: float
    n_tokens: int
    n_words: int

    def score(self, texts: list[bytes | None]) -> list[tuple[int, int, float, float]]:
        """For each text: tokens, known tokens, and the log10 probability by single words and by the model."""
        if not texts:
            return []
        found = tokens(texts)
        ids, counts = self.words.find(found.distinct)
        context, counts = self.contexts.at(ids), counts[:, 0]
        alone = (context[:, 2] + self.unseen)[found.places]
        followed, left = (_before(context[:, k][found.places], found.starts, self.start[k]) for k in (0, 1))
        words = ids[found.places]
        previous = _before(words, found.starts, START_ID)
        _, pair = self.pairs.find(np.where((words >= 0) & (previous >= 0), (previous << 32) | words, -1))
        n = pair[:, 0]
        kept = np.maximum(n - np.asarray(self.pair_discounts)[np.minimum(n, 3).astype(int)], 0) / np.maximum(followed, 1)
        model = np.log10(np.where(followed > 0, kept + left * alone, alone))
        base = np.log10((counts + 1) / (self.n_tokens + self.n_words + 1))[found.places]
        known = np.add.reduceat((counts > 0).astype(np.int64)[found.places], found.starts)
        return list(zip(found.sizes.tolist(), known.tolist(), np.add.reduceat(base, found.starts).tolist(), np.add.reduceat(model, found.starts).tolist(), strict=True))


def _before(values: np.ndarray, starts: np.ndarray, at_start: float) -> np.ndarray:
    """Each token's value of the token before it."""
    values = np.roll(values, 1)
    values[starts] = at_start
    return values


def _counted(texts: DataFrame, keys_of: Callable[[Tokens], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Sums how often each key occurs; each batch is summed before it is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, n = keys_of(tokens(batch["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Counts all texts of `docs`."""
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    counted = written(_counted(texts, lambda found: (found.distinct, np.bincount(found.places, minlength=len(found.distinct)))), "lm-words")
    n_tokens, n_words = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    if n_words >= START_ID:
        raise ValueError(f"{n_words} distinct words are too many to number in 31 bits")
    words = store_sorted(counted, "lm-word-arrays")

    def neighbours(found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        ids = words.find(found.distinct)[0][found.places]
        return np.unique((_before(ids, found.starts, START_ID) << 32) | ids, return_counts=True)

    pairs = written(_counted(texts, neighbours), "lm-pairs")
    off = _discounts(pairs, "n")
    taken = F.element_at(F.array(*map(F.lit, off)), F.least("n", F.lit(3)).cast("int") + 1)
    before = pairs.groupBy(F.shiftright("key", 32).alias("id")).agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("left"))
    before = written(before, "lm-before")
    after = written(pairs.groupBy(F.col("key").bitwiseAND((1 << 32) - 1).alias("id")).agg(F.count("*").alias("n")), "lm-after")
    less = _discounts(after, "n")
    taken_after = F.element_at(F.array(*map(F.lit, less)), F.least("n", F.lit(3)).cast("int") + 1)
    kinds, left = after.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(taken_after), F.lit(0.0))).first()
    # Every token follows another or the start, so `after` has all ids; nothing follows the end.
    contexts = after.join(before, "id", "left").select(
        "id", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("left", F.lit(0.0)).alias("left"), ((F.col("n") - taken_after) / F.lit(max(kinds, 1))).alias("p"))
    start = before.where(F.col("id") == int(START_ID)).select("total", "left").first()
    return LanguageModel(
        words, store_sorted(contexts, "lm-context-arrays"), store_sorted(pairs, "lm-pair-arrays"), tuple(start or (0.0, 0.0)),
        off, (left / kinds if kinds else 1.0) / (n_words + 1), n_tokens, n_words)


def probability(text: Column, model: LanguageModel) -> Column:
    """A struct of n_tokens, n_known, base_score and score, log10 probabilities of the whole text."""
    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = [row for at in range(0, len(texts), TOGETHER) for row in model.score(texts.iloc[at : at + TOGETHER].tolist())]
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "base_score", "score"])

    return score(text.cast("binary"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores all documents; one fold of seven is held out of the training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), probability(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score")
