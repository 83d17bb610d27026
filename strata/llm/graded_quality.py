"""Quality classifier: ordinal regression with cumulative links on graded ratings.

All grades share one weight per hashed word, and ordered thresholds part them:
P(grade <= j) = sigmoid(threshold_j - sum of the text's weights). That gives an
expected grade and the probability of a grade or better, by which texts are selected.

The model learns from a bounded sample of rated texts and judges whole texts.
Null and empty texts have no words and get the thresholds' own probabilities.
Repeated rows get equal results. With a single grade every text has that one, and
without ratings every text has grade 0. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from strata.sources.tables import read_table

BITS = 20
#: The model learns from at most so many rated texts, those with the lowest hashes of their ids.
MAX_RATED = 12_000
#: Words in fewer rated texts get no weight.
LEAST_TEXTS = 5
SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
LETTERS = bytes(c for c in range(256) if c > 127 or chr(c).isalnum())
_ONLY_LETTERS = bytes.maketrans(SIGNS, b" " * len(SIGNS))
_ONLY_SIGNS = bytes.maketrans(LETTERS, b" " * len(LETTERS))


def features(text: str | None) -> np.ndarray:
    """Hashes of the distinct words and runs of signs in a text, A-Z in lower case."""
    data = (text or "").encode("utf-8", "replace").lower()
    found = {*data.translate(_ONLY_LETTERS).split(), *data.translate(_ONLY_SIGNS).split()}
    return np.unique(np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)) >> np.uint64(64 - BITS)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, found: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 on, or better."""
        return _sigmoid(self.weights[found].sum() - self.thresholds)


def fit(rows: list[np.ndarray], grades: np.ndarray, steps: int = 200, rate: float = 0.05, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood with a small penalty on the weights, by Adam over all rows at once."""
    top = int(grades.max(initial=0))
    if not len(grades) or grades.min() == top:  # nothing to tell apart: every text has that grade, or 0
        return OrdinalModel(np.zeros(1 << BITS, np.float32), np.full(top, -30.0))
    sizes = np.array([len(r) for r in rows])
    of, column = np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows)
    common = np.bincount(column, minlength=1 << BITS)[column] >= LEAST_TEXTS
    of, column = of[common], column[common]
    known, column = np.unique(column, return_inverse=True)
    passed = (grades[:, None] > np.arange(top)).astype(float)  # one column per threshold
    share = np.clip(passed.mean(axis=0), 0.01, 0.99)
    x = np.concatenate((np.zeros(len(known)), [np.log(1 / share[0] - 1)], np.log(np.maximum(np.diff(np.log(1 / share - 1)), 0.05))))
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w, gaps = x[: len(known)], np.exp(x[len(known) + 1 :])
        thresholds = x[len(known)] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(of, w[column], len(rows))
        # P(grade) is a difference of two neighbouring tails; its gradient follows from theirs.
        tail = np.concatenate((np.ones((len(rows), 1)), _sigmoid(score[:, None] - thresholds), np.zeros((len(rows), 1))), axis=1)
        slope, at = tail * (1 - tail), np.arange(len(rows))
        likely = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-9)
        upper, lower = slope[at, grades] / likely, slope[at, grades + 1] / likely
        by_score = (lower - upper) / len(rows)
        by_threshold = np.bincount(grades, upper / len(rows), top + 2)[1 : top + 1] - np.bincount(grades + 1, lower / len(rows), top + 2)[1 : top + 1]
        rest = np.cumsum(by_threshold[::-1])[::-1]
        slope_of_all = np.concatenate((np.bincount(column, by_score[of], len(known)) + decay * w, [rest[0]], rest[1:] * gaps))
        first, second = 0.9 * first + 0.1 * slope_of_all, 0.99 * second + 0.01 * slope_of_all**2
        x = x - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BITS, np.float32)
    weights[known] = x[: len(known)]
    return OrdinalModel(weights, x[len(known)] + np.concatenate(([0.0], np.cumsum(np.exp(x[len(known) + 1 :])))))


def learn(rated: DataFrame, key: str = "doc_id", text: str = "text", grade: str = "grade", max_rated: int = MAX_RATED) -> OrdinalModel:
    """Learns from rows with an id, a text and a grade from 0 up; rows without a grade are left out."""

    @F.pandas_udf("array<int>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(features, na_action=None)

    sample = rated.where(F.col(grade).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(grade).cast("int").alias("grade"))
    rows = sample.orderBy(F.xxhash64("key"), "key").limit(max_rated).select(found("text").alias("found"), "grade").toPandas()
    return fit([np.asarray(r, np.int32) for r in rows["found"]], rows["grade"].to_numpy(np.int64))


def grade_of(text: Column | str, model: OrdinalModel, select_from: int) -> Column:
    """A struct of the expected grade and the tail probability of grade `select_from` or better."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # a fixed number of weights

    @F.pandas_udf("expected_grade double, tail_probability double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        tails = [shared.value.at_least(features(t)) for t in texts]
        return pd.DataFrame([(float(t.sum()), float(t[select_from - 1]) if len(t) >= select_from else 0.0) for t in tails], columns=["expected_grade", "tail_probability"])

    return judge(text)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade and the probability that it is fit for training.

    The grades come from the table of labels: 0 toxic, 1 poor, 2 good. `kept` selects by the probability of grade 2.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality")).alias("grade"))
    # Only the labels that can be in the sample are joined, so few texts are moved.
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_RATED)
    model = learn(docs.join(F.broadcast(chosen), "doc_id"))
    return docs.select("doc_id", grade_of("text", model, 2).alias("found")).select("doc_id", "found.*").withColumn("kept", F.col("tail_probability") >= 0.5)
