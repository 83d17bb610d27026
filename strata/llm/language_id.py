"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter n-grams in order. A text is
given the language whose profile has the text's own most frequent n-grams
least out of place: the distance sums, over those n-grams, how far apart the
two ranks are, and an n-gram that the profile lacks counts as a whole profile.

Null texts, empty texts and texts without a letter are `und` with score 0.
Equal distances go to the language that sorts first. Rows with a null language
teach nothing; without any labelled text every result is `und`.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import in_fold, in_slices
from strata.sources.tables import read_table

PROFILE_SIZE = 400
UNDETERMINED = "und"
#: Characters handled at once when counting, which bounds a task's memory.
SLICE = 1 << 18


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(text: str, start: int, stop: int) -> np.ndarray:
    """Codes of the n-grams of one to three letters around each letter of a part of a lower-case text; all that is no letter is a gap."""
    points = np.frombuffer(text[max(start - 1, 0) : stop + 1].encode("utf-32-le", "replace"), np.uint32)
    ends = [1] * (start == 0), [1] * (stop >= len(text))
    points = np.concatenate((ends[0], np.where(_letters()[points], points, 1), ends[1])).astype(np.uint64)
    letter = points != 1
    here, pairs = letter[1:-1], (points[1:-1] << np.uint64(21)) | points[2:]
    return np.concatenate((points[1:-1][here], pairs[here & letter[2:]], ((points[:-2] << np.uint64(42)) | pairs)[here]))


def _counted(text: str, part: int = SLICE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram codes of a text and their counts, a part at a time. Parts see the letters beside them, so the cuts change no count."""
    text = text.lower()
    parts = [np.unique(_grams(text, i, min(i + part, len(text))), return_counts=True) for i in range(0, max(len(text), 1), part)]
    if len(parts) == 1:
        return parts[0]
    codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def ranked_grams(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's most frequent n-grams, most frequent first, ties by code."""
    codes, counts = _counted(text)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, 2500):
        rows = batch.to_pandas()
        for lang, texts in rows.groupby("lang")["text"]:
            codes, counts = _counted("\n".join(texts))
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "gram": codes.astype(np.int64), "n": counts})


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's `size` most frequent n-grams over all labelled texts, in rank order.

    The counting is a Spark aggregate; only `size` codes per language reach the driver.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = labelled.mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= size).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def language_of(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """A struct of `lang`, the language whose profile is nearest, and `score`, 1 for ranks that all agree."""
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.asarray(profiles[n], np.uint64) for n in names])) if names else np.empty(0, np.uint64)
    ranks = np.full((len(known), len(names)), -1, np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, np.asarray(profiles[name], np.uint64)), k] = np.arange(len(profiles[name]))

    def judge(value: str | None) -> tuple[str, float]:
        own = ranked_grams(value, size) if value and len(known) else known[:0]
        if not len(own):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        theirs = np.where((known[at] == own)[:, None], ranks[at], -1)
        apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return names[best], 1.0 - float(apart[best]) / (size * len(own))

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=["lang", "score"])

    return nearest(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three folds; `held_out` marks the third."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    profiles = learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
