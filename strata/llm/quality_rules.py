"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Each text becomes a vector of transformed statistics. Per language and source,
the centre and spread come from the minimum covariance determinant: starting
from medians, the nearest three quarters of the texts are kept and their mean
and covariance taken again, a few times over. A text whose Mahalanobis distance
from its group is beyond a limit is rejected. All steps are Spark aggregates
over every text; a group is never gathered in one place.

Null and empty texts have all statistics 0 and fail the fixed limits. Groups
with fewer than `MIN_GROUP` texts are judged with all texts of their language,
those of large groups included, and with all texts of the table where the
language has too few; a null language or source is a value of its own. Repeated rows count as often as they occur and get
equal verdicts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import window_hashes, word_hashes, written
from strata.sources.tables import read_table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
MIN_WORDS = 50
MIN_GROUP = 200
#: Share of a group's texts that its centre and spread are taken from.
CORE_SHARE = 0.75
STEPS = 3
#: Added to the standard deviations of word length and symbols.
LEAST_SPREAD = 0.05
#: The same for repeated lines and repeated runs in long texts: most texts repeat nothing, but half of a long text is too much.
REPEAT_SPREAD = 0.13
#: Words that one repeated run of three brings.
RUN_WORDS = 6
#: Squared distance beyond which a text is an outlier: five standard deviations.
FARTHEST = 25.0


def _statistics(text: str | None) -> tuple[int, ...]:
    if not text:
        return (0,) * len(STATISTICS)
    data = text.encode("utf-8", "replace")
    words = word_hashes(data)
    windows = window_hashes(words, 3)
    repeated = 0
    if len(windows):
        _, where, counts = np.unique(windows, return_inverse=True, return_counts=True)
        found = np.concatenate((counts[where] > 1, [False, False]))
        repeated = int((found | np.roll(found, 1) | np.roll(found, 2)).sum())
    lines = [line for line in data.split(b"\n") if line.strip(WHITE)]
    return (len(words), len(text) - (len(data) - len(data.translate(None, WHITE))), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines), len(lines) - len(set(lines)), repeated)


def text_statistics(text: Column | str) -> Column:
    """Words, characters in words, symbols, lines with a word, repeats of such lines, and words in repeated 3-word runs."""

    @F.pandas_udf(", ".join(f"{name} long" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_statistics(t) for t in texts], columns=STATISTICS)

    # Otherwise a filter on the statistics would measure every text a second time.
    return measure.asNondeterministic()(text)


def breaks_limits(s: Column) -> Column:
    """Fewer than 50 words, or over half of them in repeated runs."""
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def _vector(s: Column) -> list[Column]:
    """Word length, symbols, repeated lines and repeated runs, on scales that make usual texts look normal."""
    return [
        F.log(F.try_divide(s["word_chars"], s["n_words"])),
        F.sqrt(F.try_divide(s["n_symbols"], s["word_chars"])),
        F.sqrt(F.try_divide(s["n_dup_lines"], s["n_lines"])),
        F.sqrt(F.try_divide(s["n_repeat_words"], s["n_words"])),
    ]


def _repeat_variances(s: Column) -> list[Column]:
    """What is added to the variances of repeated lines and runs. The root of a share of n things varies by 1 / 4n by chance, so one repeat is usual in a short text."""
    return [REPEAT_SPREAD**2 + F.coalesce(F.try_divide(F.lit(k / 4), s[n]), F.lit(0.0)) for k, n in ((1, "n_lines"), (RUN_WORDS, "n_words"))]


def _fitted(centre: Column | str, products: Column | str) -> Column:
    """From means and mean products: the centre, the inverse covariance of the first two statistics, and how the two on repeats depend on them and vary besides."""

    @F.pandas_udf("centre array<double>, inverse array<double>, slopes array<double>, rest array<double>")
    def fit(centres: pd.Series, products: pd.Series) -> pd.DataFrame:
        rows = []
        for m, p in zip(centres, products, strict=True):
            spread = np.asarray(p, float).reshape(len(m), len(m)) - np.outer(m, m)
            inverse = np.linalg.inv(spread[:2, :2] + np.eye(2) * LEAST_SPREAD**2)
            slopes = spread[2:, :2] @ inverse
            rows.append((m, inverse.ravel(), slopes.ravel(), (spread[2:, 2:] - slopes @ spread[:2, 2:]).ravel()))
        return pd.DataFrame(rows, columns=["centre", "inverse", "slopes", "rest"])

    return fit(centre, products)


def _distance(x: list[Column], added: list[Column], fit: Column) -> Column:
    """The squared Mahalanobis distance, with each text's own `added` variances of repeats."""
    a, b, *repeats = [v - fit["centre"][i] for i, v in enumerate(x)]
    inverse, slopes, rest = fit["inverse"], fit["slopes"], fit["rest"]
    c, d = (v - slopes[2 * i] * a - slopes[2 * i + 1] * b for i, v in enumerate(repeats))
    of_c, both, of_d = rest[0] + added[0], rest[1], rest[3] + added[1]
    return inverse[0] * a * a + 2 * inverse[1] * a * b + inverse[3] * b * b + (of_d * c * c - 2 * both * c * d + of_c * d * d) / (of_c * of_d - both * both)


def _same(a: DataFrame, b: DataFrame, names: tuple[str, ...]) -> Column:
    out = F.lit(True)
    for name in names:
        out = out & a[name].eqNullSafe(b[name])
    return out


def _pools(rows: DataFrame) -> DataFrame:
    """For each language and source: the pool it is judged with, and all pools in use that its rows count in."""
    groups = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    langs = written(groups.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("in_lang"), F.min("n").alias("smallest")), "quality-languages")
    any_rare = F.lit(not langs.where(F.col("in_lang") < MIN_GROUP).isEmpty())
    none = F.lit(None).cast("string")
    own, wider, widest = (F.to_json(F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))) for level, lang, source in (
        (2, F.col("lang"), F.col("source")), (1, F.col("lang"), none), (0, none, none)))
    large, common = F.col("n") >= MIN_GROUP, F.col("in_lang") >= MIN_GROUP
    joined = groups.join(langs, groups["lang"].eqNullSafe(langs["of"]))
    return written(joined.select("lang", "source", F.when(large, own).when(common, wider).otherwise(widest).alias("pool"), F.array_compact(F.array(
        F.when(large, own), F.when(common & (F.col("smallest") < MIN_GROUP), wider), F.when(any_rare, widest))).alias("counts_in")), "quality-pools")


def robust_fits(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance per language and source. `rows` has lang, source, the vector x0 to x3 and the added variances v0 and v1."""
    x, added = ["x0", "x1", "x2", "x3"], ["v0", "v1"]
    pools = _pools(rows)
    pooled = rows.join(pools.drop("pool"), _same(rows, pools, ("lang", "source"))).select(F.explode("counts_in").alias("pool"), *x, *added)
    middle = [F.percentile_approx(c, 0.5, 1000) for c in x]
    start = pooled.groupBy("pool").agg(F.array(*middle).alias("m"), F.array(*[F.var_pop(c) for c in x]).alias("v"))
    # The first distances use medians and plain variances, without covariances.
    flat = [F.col("m")[i] * F.col("m")[j] + (F.col("v")[i] if i == j else F.lit(0.0)) for i in range(len(x)) for j in range(len(x))]
    fits = written(start.select("pool", _fitted("m", F.array(*flat)).alias("fit")), "quality-fit")
    for _ in range(STEPS):
        near = pooled.join(fits, "pool").withColumn("d", _distance([F.col(c) for c in x], [F.col(c) for c in added], F.col("fit"))).drop("fit")
        edge = written(near.groupBy("pool").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("edge")), "quality-edge")
        core = near.join(edge, "pool").where(F.col("d") <= F.col("edge")).groupBy("pool").agg(
            F.array(*[F.avg(c) for c in x]).alias("m"), F.array(*[F.avg(F.col(a) * F.col(b)) for a in x for b in x]).alias("p"))
        fits = written(core.select("pool", _fitted("m", "p").alias("fit")), "quality-fit")
    return written(pools.join(fits, "pool").select("lang", "source", "fit"), "quality-fits")


def judge(measured: DataFrame, lang: str = "lang", source: str = "source", statistics: str = "statistics", into: str = "quality") -> DataFrame:
    """All rows with a struct `quality`, or another name, which replaces a column of that name: base_failed, distance from the usual texts (null if base_failed) and kept.

    `measured` has the struct from `text_statistics`. It is read twice, so write it first if that costs less than measuring again.
    """
    s, failed = F.col(f"`{statistics}`"), breaks_limits(F.col(f"`{statistics}`"))
    vector = [v.alias(f"{name}{i}") for name, values in (("x", _vector(s)), ("v", _repeat_variances(s))) for i, v in enumerate(values)]
    rows = measured.where(~failed).select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{source}`").alias("source"), *vector)
    fits = robust_fits(written(rows, "quality-vectors")).select(F.struct("lang", "source", "fit").alias("_group"))
    own = measured[f"`{lang}`"].eqNullSafe(F.col("_group.lang")) & measured[f"`{source}`"].eqNullSafe(F.col("_group.source"))
    distance = F.when(~failed, _distance(_vector(s), _repeat_variances(s), F.col("_group.fit")))
    return measured.join(fits, own, "left").select(*[measured[f"`{c}`"] for c in measured.columns if c != into], F.struct(
        failed.alias("base_failed"), distance.alias("distance"), (~failed & (F.coalesce(distance, F.lit(0.0)) <= FARTHEST)).alias("kept")).alias(into))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    measured = written(docs.select("doc_id", "lang", "source", text_statistics("text").alias("statistics")), "quality-statistics")
    return judge(measured).select("doc_id", "statistics.*", "quality.*")
