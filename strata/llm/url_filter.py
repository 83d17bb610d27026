"""URL filters: host and path rules, then boosted trees on lexical features.

A rule names a host and a path. It fits the host and all its subdomains, on
paths that start with the rule's; the longest fitting rule decides. URLs that no
rule fits go to gradient-boosted trees that know only how a URL is written:
its length, depth, share of digits, entropy, number of parameters and how often
the labelled URLs of its host's last parts were blocked.

Null URLs and URLs without `://` have an empty host and path and fit no rule.
Repeated rows get equal verdicts. Where the labelled URLs are missing or all
alike, the trees are replaced by the share of blocked ones, 0 if there are none;
where only those that the trees would learn from are alike, by the share of the
host's last two parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import written
from strata.sources.tables import read_table

FEATURES = ("length", "depth", "digits", "entropy", "parameters", "hyphens", "last_blocked", "last_two_blocked")
#: The trees learn from at most so many labelled URLs, those with the lowest hashes.
MAX_LABELLED = 20_000
#: Labelled URLs that a suffix is taken to have at the overall share of blocked ones.
PRIOR = 5.0


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return F.endswith(F.concat(F.lit("."), host), F.lit(f".{self.host}")) & F.startswith(path, F.lit(self.path))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between `://` and the path, with A-Z in lower case, and the path up to the query or fragment."""
    parts, text = r"(?s)^.*?://([^/?#]*)([^?#]*)", F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """A struct of the longest fitting rule's text and verdict, or null."""
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    return F.coalesce(*[F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest])


def _last_parts(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the features that need no labels. `urls` has url, host and path."""
    text = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return urls.withColumns({
        "length": F.length(text).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
        "entropy": F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
        "parameters": (F.length(text) - F.length(F.replace(text, F.lit("="), F.lit("")))).cast("double"),
        "hyphens": (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
    })


@dataclass(frozen=True)
class UrlModel:
    """The blocked shares of host suffixes, and the trees that use them."""

    overall: float
    suffixes: DataFrame | None
    trees: Transformer | None

    def features(self, urls: DataFrame) -> DataFrame:
        """Adds all features."""
        for n, name in ((1, "last_blocked"), (2, "last_two_blocked")):
            known = self.suffixes.where(F.col("parts") == n).select(F.col("suffix").alias("_suffix"), F.col("blocked").alias(name))
            urls = urls.join(known, _last_parts(F.col("host"), n) == F.col("_suffix"), "left").drop("_suffix").fillna(self.overall, [name])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_lexical(urls))

    def score(self, urls: DataFrame) -> DataFrame:
        """Adds `blocked`, the probability that a URL is to be blocked. `urls` has url, host and path."""
        if self.suffixes is None:
            return urls.withColumn("blocked", F.lit(self.overall))
        if self.trees is None:
            return self.features(urls).select(*urls.columns, F.col("last_two_blocked").alias("blocked"))
        judged = self.trees.transform(self.features(urls))
        return judged.select(*urls.columns, vector_to_array("probability")[1].alias("blocked"))


def learn(labelled: DataFrame, max_labelled: int = MAX_LABELLED, trees: int = 20, depth: int = 4) -> UrlModel:
    """Learns from rows with url, host, path and label, 1 for blocked and 0 for allowed: shares from all of them, trees from a bounded number."""
    labelled = labelled.select("url", "host", "path", F.col("label").cast("double").alias("label"))
    suffix = F.explode(F.array(*[F.struct(F.lit(n).alias("parts"), _last_parts(F.col("host"), n).alias("suffix")) for n in (1, 2)]))
    counts = written(labelled.select(suffix.alias("s"), "label").groupBy("s.parts", "s.suffix").agg(F.sum("label").alias("n_blocked"), F.count("label").alias("n")), "url-suffix-counts")
    overall = counts.where("parts = 1").agg(F.try_divide(F.sum("n_blocked"), F.sum("n"))).first()[0]
    if overall in (None, 0.0, 1.0):
        return UrlModel(overall or 0.0, None, None)
    suffixes = counts.select("parts", "suffix", ((F.col("n_blocked") + PRIOR * overall) / (F.col("n") + PRIOR)).alias("blocked"))
    model = UrlModel(overall, suffixes, None)
    bounded = written(labelled.orderBy(F.xxhash64("url"), "url").limit(max_labelled), "url-labelled")
    if bounded.select("label").distinct().count() < 2:
        return model
    ready = written(model.features(bounded).select("features", "label"), "url-features")
    return UrlModel(overall, suffixes, GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7).fit(ready))


#: Hosts and paths with a fixed verdict.
RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
#: Words in a host name that mark it as unwanted. They label the URLs that the trees learn from.
UNWANTED = ("adult", "bets", "casino", "spam")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the URL of every page by the rules, and the rest by trees that learn from hosts with unwanted words."""
    host, path = host_and_path(F.col("url"))
    urls = read_table(spark, folder, "pages").select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "by_rule", fitting_rule(F.col("host"), F.col("path"), RULES))
    unwanted = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, UNWANTED)))
    model = learn(urls.where("host != ''").withColumn("label", unwanted.cast("int")))
    return model.score(urls).select("page_id", "host", "path", "by_rule.rule", F.coalesce(
        "by_rule.verdict", F.when(F.col("blocked") > 0.5, "block").otherwise("allow")).alias("verdict"), F.col("blocked").alias("score"))
