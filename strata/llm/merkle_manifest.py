"""A manifest of a dataset as a hash tree: one root for all rows, and a proof for each row.

A row's leaf is the SHA-256 of its fields. Within each group the leaves, in the order of their
keys, are hashed together eight at a time until one node is left; the groups' nodes are hashed
together in the same way. Whoever knows the root can check a row with its proof alone.

A row's rank in its group, written with the digits 0 to 7, is its way through the tree. Blocks
of 512 ranks are rolled up by grouping one digit away after the other, each time nesting the
children's structs in their parent; unfolding a block then gives every row its siblings. The
blocks' own nodes are the next, 512 times smaller table to roll up. Only a block as a whole
meets the path above it, so no join sees single rows, and no task sees more than a block.

Null fields count as `-`, so they differ from empty texts. Rows with a null key come first and
repeated keys are ordered by their leaves. Other columns have no part in it, whatever their
names. An empty table gives no rows, and so has no root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes hashed together, and how many digits of a rank a block rolls up.
WIDTH, DIGITS = 8, 3
BLOCK = WIDTH**DIGITS
#: The siblings on the way to the root, from the leaf's own level on.
PATH = "array<struct<left:string,right:string>>"


def leaf(values: list[Column]) -> Column:
    """The SHA-256 of values, each written as its UTF-8 length, a colon and itself."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof(path: Column) -> Column:
    """One digest for all siblings of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's rank in its `tree`, from 0, and `nodes`, the number of nodes there.

    The rows are sorted in ranges over all tasks, so a tree of any size is spread evenly; a
    row's rank follows from its place in its range and the number of rows in earlier ranges.
    """
    ranges = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = nodes.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order)
    placed = written(placed.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)), "manifest-order")
    runs = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("tree").alias("_tree"), F.col("range").alias("_range"), "first",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("nodes"))
    found = placed.join(runs, placed["tree"].eqNullSafe(runs["_tree"]) & (placed["range"] == runs["_range"]))
    return found.select(*nodes.columns, (F.col("at") - F.col("first") + F.col("before")).alias("rank"), "nodes")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block: tree, rank and nodes as in the table of blocks, the block's digest and its nested children.

    `nodes` has tree, rank, nodes, digest and any further columns, which stay with the children.
    """
    within = [f"digit{k}" for k in reversed(range(DIGITS))]
    rows = nodes.withColumn("block", F.floor(F.col("rank") / BLOCK))
    rows = rows.withColumns({f"digit{k}": F.floor(F.col("rank") / WIDTH**k) % WIDTH for k in range(DIGITS)})
    carried = [c for c in nodes.columns if c not in ("tree", "rank", "nodes", "digest")]
    for k in range(DIGITS):
        child = F.struct(within[-1], "digest", *carried)
        rows = rows.groupBy("tree", "block", "nodes", *within[:-1]).agg(F.array_sort(F.collect_list(child)).alias("children"))
        alone = F.col("nodes") <= WIDTH**k  # the tree ended below this level
        rows = rows.withColumn("digest", F.when(alone, F.col("children")[0]["digest"]).otherwise(F.sha2(F.array_join("children.digest", ""), 256)))
        within, carried = within[:-1], ["children"]
    return rows.select("tree", F.col("block").alias("rank"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"), "digest", "children", F.col("nodes").alias("below"))


def _unfolded(blocks: DataFrame, columns: list[str]) -> DataFrame:
    """Gives every node of every block its path: the siblings on its way up, from its own level on."""
    rows = blocks
    for k in reversed(range(DIGITS)):
        rows = rows.select("tree", "top", "rank", "below", "path", F.col("children.digest").alias("digests"), F.posexplode("children").alias("digit", "child"))
        left = F.array_join(F.slice("digests", F.lit(1), F.col("digit")), "")
        right = F.array_join(F.slice("digests", F.col("digit") + 2, F.lit(WIDTH)), "")
        step = F.when(F.col("below") > WIDTH**k, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(F.array().cast(PATH))
        place = (F.col("rank") * WIDTH + F.col("digit")).alias("rank")
        kept = ["child.children"] if k else [F.col("child.digest").alias("digest"), *[f"child.{c}" for c in columns]]
        rows = rows.select("tree", "top", place, "below", F.concat(step, "path").alias("path"), *kept)
    return rows.drop("below")


def _top(nodes: DataFrame) -> DataFrame:
    """The last node of each tree, with nothing above it."""
    return nodes.select("tree", "rank", F.col("digest").alias("top"), F.array().cast(PATH).alias("path"))


def _top_of_all(nodes: DataFrame) -> DataFrame:
    """The last node of each tree, in the tree of all trees."""
    all_trees = _ranked(nodes.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    found = _with_paths(all_trees, ["name"], _top)
    return found.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("rank"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")


def _with_paths(nodes: DataFrame, columns: list[str], top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every ranked node with what `top` says of its tree, and its path. `columns` are further ones to keep."""
    blocks = written(_rolled_up(nodes), "manifest-blocks")
    upper = blocks.select("tree", "rank", "nodes", "digest")
    paths = top(upper) if blocks.where("nodes > 1").isEmpty() else _with_paths(upper, [], top)
    paths = written(paths.select(F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), "top", "path"), "manifest-paths")
    above = blocks.join(paths, blocks["tree"].eqNullSafe(paths["_tree"]) & (blocks["rank"] == paths["_rank"]))
    return _unfolded(above, columns)


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, key: str = "doc_id", group: str = "lang", presented: dict[str, str] | None = None) -> DataFrame:
    """One row per row of `docs`: its key, leaf, its group's subroot, the root, proof_sha256 and path.

    `presented` names columns whose values were handed in for fields, say by someone who claims to
    hold the row. `folded_root` is the root that follows from these values, and `verified` is
    true where that is the true root. Without it the row's own values are checked.
    """
    given = [F.col(f"`{(presented or {}).get(f, f)}`") for f in fields]
    own = leaf([F.col(f"`{f}`") for f in fields])
    leaves = written(docs.select(F.col(f"`{group}`").cast("string").alias("tree"), F.col(f"`{key}`").alias("key"), own.alias("digest"), leaf(given).alias("presented")), "manifest-leaves")
    rows = _with_paths(_ranked(leaves, ["key", "digest"]), ["key", "presented"], _top_of_all)
    found = rows.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "top.subroot", "top.root", proof(F.col("path")).alias("proof_sha256"), folded(F.col("presented"), F.col("path")).alias("folded_root"), "path")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
