"""Near-duplicate texts by an exact Jaccard join on word shingles, filtered under several token orders.

If two sets are alike enough, they share a token among the first few under any
common order of all tokens. One order may bring unrelated sets together by
chance, so a pair is compared only if its sets share such a prefix token under
each of several orders.

1. Equal sets become one class, so copies cost no more than one text.
2. Under the order of plain hashes, a set must share many of its first tokens
   with some other set. This drops most texts without a partner.
3. For the rest, the orders go from rare to frequent tokens, each breaking ties
   in its own way. Sets that share prefix tokens under all of them are compared.
4. Tokens in more than `FREQUENT` prefixes come from large groups of near copies.
   Their sets are compared in blocks inside one task each, and a block gives only
   enough links to connect what belongs together.
5. Linked texts form components.

Texts with fewer words than a shingle are one shingle; null texts and texts
without words have no shingles and link with nothing. Repeated rows and repeated
ids are one node. The empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from strata.llm.common import in_slices, window_hashes, word_hashes, written
from strata.sources.tables import read_table

ORDERS = 3
FREQUENT = 32
BLOCK = 256


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words, A-Z in lower case."""
    words = word_hashes((text or b"").lower())
    found = window_hashes(words, min(size, len(words))) if len(words) else words
    return np.unique(found).view(np.int64)


def _seen(n: int, percent: int) -> int:
    """How many tokens of a set the first filter looks at: a little over twice as many as a partner may lack."""
    return min(n, max(48, 9 * (100 - percent) * n // 400))


def _needed(n: int, percent: int) -> int:
    """How many of those have to occur in another set, whatever the size of the partner."""
    sizes = (n, (percent * n + 99) // 100, 100 * n // percent)
    return max(1, min(min(_seen(n, percent), _seen(m, percent)) - (100 - percent) * (n + m) // (100 + percent) for m in sizes) - 1)


def _profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(t, size) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.array([s.view(np.uint64)[np.argsort(s.view(np.uint64))[: _seen(len(s), percent)]].view(np.int64) if len(s) else s for s in sets], pa.list_(pa.int64())),
                pa.array([_needed(len(s), percent) if len(s) else 0 for s in sets], pa.int64())], names=["id", "n", "same", "first", "needed"])

    return docs.mapInArrow(profile, "id long, n long, same binary, first array<long>, needed long")


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each id of the links a, b can reach: columns id and component.

    Every id takes the smallest label around it, then its label's own label, until nothing changes.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "component-links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "component-labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        closer = labels.join(near, labels["id"] == near["a"]).select("id", F.least("component", "near").alias("component"), F.col("component").alias("was"))
        closer = written(closer, "component-near")
        parents = closer.select(F.col("id").alias("parent"), F.col("component").alias("top"))
        moved = written(closer.join(parents, closer["component"] == parents["parent"]).select("id", F.least("component", "top").alias("component"), "was"), "component-labels")
        labels = moved.select("id", "component")
        if moved.where("component != was").isEmpty():
            return labels


def _alike(percent: int, shared: Column, a: Column, b: Column) -> Column:
    return 100 * shared >= percent * (a + b - shared)


def _linked_in_block(percent: int):
    """Compares all sets of two blocks and links each one to the smallest id it is connected with there."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        n, of = rows["n"].to_numpy(), np.repeat(np.arange(len(rows)), rows["n"])
        known, token, counts = np.unique(np.concatenate(rows["tokens"].to_numpy()), return_inverse=True, return_counts=True)
        order = np.argsort(token, kind="stable")
        order = order[counts[token[order]] > 1]
        of, token = of[order], np.unique(token[order], return_inverse=True)[1]
        shared = np.zeros((len(rows), len(rows)), np.float32)
        for start in range(0, int(token.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(token, (start, start + 4096))
            part = np.zeros((len(rows), 4096), np.float32)
            part[of[a:b], token[a:b] - start] = 1
            shared += part @ part.T
        alike = 100 * shared >= percent * (n[:, None] + n[None, :] - shared)
        np.fill_diagonal(alike, True)
        label = np.arange(len(rows))
        while True:
            new = np.where(alike, label[None, :], len(rows)).min(axis=1)
            if (new == label).all():
                break
            label = new[new]
        linked = label != np.arange(len(rows))
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

    return link


def _links_in_groups(sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share frequent prefix tokens. Their groups are compared block by block."""
    frequent = prefixes.where((F.col("order") == 0) & (F.col("df") > FREQUENT))
    heads = frequent.groupBy("token").agg(F.min("id").alias("b"))
    groups = written(components(frequent.join(heads, "token").select(F.col("id").alias("a"), "b")), "join-groups")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j")))
    dealt = groups.join(blocks, "component").withColumn("own", own).withColumn("pair", F.explode(pairs))
    return dealt.join(sets, "id").select("component", "pair", "id", "n", "tokens").groupBy("component", "pair").applyInPandas(_linked_in_block(percent), "a long, b long")


def _ranked_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Rows of order, id, n, token and df, the number of sets with the token: each set's first tokens under each order."""
    tokens = sets.select("id", "n", F.explode("tokens").alias("token"))
    df = tokens.groupBy("token").agg(F.count("*").alias("df"))
    ranked = tokens.join(df, "token").groupBy("id", "n").agg(F.collect_list(F.struct("df", "token")).alias("tokens"))
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1

    def prefix(order: int) -> Column:
        placed = F.transform("tokens", lambda t: F.struct(t["df"].alias("df"), F.xxhash64(t["token"], F.lit(order)).alias("tie"), t["token"].alias("token")))
        return F.slice(F.array_sort(placed), F.lit(1), length.cast("int"))

    orders = F.array(*map(prefix, range(ORDERS)))
    listed = ranked.select("id", "n", F.posexplode(orders).alias("order", "prefix"))
    return listed.select("order", "id", "n", F.explode("prefix").alias("t")).select("order", "id", "n", "t.token", "t.df").where("df > 1")


def _links_by_pairs(sets: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share rarer prefix tokens under every order."""
    rare = prefixes.where(F.col("df") <= FREQUENT).groupBy("order", "token").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("ids"))  # at most FREQUENT
    first = rare.where(F.size("ids") > 1).select("order", "ids", F.posexplode("ids").alias("at", "x"))
    pairs = first.select("order", "x", F.explode(F.slice("ids", F.col("at") + 2, F.lit(FREQUENT))).alias("y"))
    close = pairs.where(100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), "order")
    candidates = close.groupBy("a", "b").agg(F.count_distinct("order").alias("orders")).where(F.col("orders") == ORDERS)
    left = sets.select(F.col("id").alias("a"), F.col("n").alias("a_n"), F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("id").alias("b"), F.col("n").alias("b_n"), F.col("tokens").alias("b_tokens"))
    compared = candidates.join(left, "a").join(right, "b")
    return compared.where(_alike(percent, F.size(F.array_intersect("a_tokens", "b_tokens")), F.col("a_n"), F.col("b_n"))).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: id, n (shingles) and component, the smallest id reachable by links.

    Texts link where the shared part of their shingles of `size` words is at least `percent` of all of them.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    profiles = written(_profiles(texts, size, percent), "join-profiles")
    classes = written(profiles.where("n > 0 and id is not null").groupBy("same").agg(F.min("id").alias("class")), "join-classes")
    alone = profiles.join(classes, "same").where(F.col("id") == F.col("class")).dropDuplicates(["same"])
    first = alone.select("class", "needed", F.explode("first").alias("token"))
    common = first.withColumn("sets", F.count("*").over(Window.partitionBy("token"))).where("sets > 1")
    likely = written(common.groupBy("class", "needed").agg(F.count("*").alias("found")).where("found >= needed").select(F.col("class").alias("id")), "join-likely")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingles(t, size) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["id", "n", "tokens"])

    sets = written(texts.join(likely, "id").mapInArrow(full, "id long, n long, tokens array<long>").dropDuplicates(["id"]), "join-sets")
    prefixes = written(_ranked_prefixes(sets, percent), "join-prefixes")
    links = _links_by_pairs(sets, prefixes, percent).union(_links_in_groups(sets, prefixes, percent))
    found = written(components(links), "join-components").withColumnRenamed("id", "class")
    named = classes.join(found, "class", "left").select("same", F.coalesce("component", "class").alias("component"))
    return profiles.join(named, "same", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents that share at least 90 % of their 3-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), size=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
