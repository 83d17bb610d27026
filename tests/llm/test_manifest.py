"""The hash-tree manifest against a plain recomputation of the tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.merkle_manifest import folded, manifest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"]]
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node, and each first node's siblings on the way there."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i // 8 * 8 : i // 8 * 8 + 8]
            siblings[k] += run[: i % 8] + run[i % 8 + 1 :]
        nodes, at = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], siblings


def _expected(rows: list[dict]) -> dict[int, tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {lang: sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in langs}
    trees = {lang: _tree([_leaf(r) for r in group]) for lang, group in groups.items()}
    root, above = _tree([trees[lang][0] for lang in langs])
    return {
        r["doc_id"]: (_leaf(r), trees[lang][0], root, _hash(*trees[lang][1][i], *above[k]))
        for k, lang in enumerate(langs) for i, r in enumerate(groups[lang])}


COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, digest string, path string, `a.b` int"


@pytest.mark.parametrize("sizes", [{"en": 1300, "fr": 9, "de": 8, None: 1, "": 65}, {"en": 1}, {str(k): 1 for k in range(20)}])
def test_equals_a_plain_tree(spark, sizes):
    rows = []
    for lang, n in sizes.items():
        for i in range(n):
            k = len(rows) * 7919 % 100_003  # ids in no order
            rows.append({"doc_id": k, "text": [None, "", f"Text é {k}", "same"][i % 4], "lang": lang, "source": None if k % 3 else "a", "n_chars": k, "digest": "x", "path": "y", "a.b": 1})
    docs = spark.createDataFrame([tuple(r.values()) for r in rows], COLUMNS).repartition(5)
    docs = docs.withColumn("handed", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    found = manifest(docs, presented={"text": "handed"}).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == _expected(rows) and len(found) == len(rows)
    texts = {r["doc_id"]: r["text"] for r in rows}
    assert all(r.verified == (r.doc_id % 2 == 1 or not texts[r.doc_id]) for r in found)


def test_odd_rows(spark):
    rows = [(None, "a", "en", None, 1, None, None, None), (None, "b", "en", None, 1, None, None, None), (1, "a", "en", "s", 1, None, None, None), (1, "a", "en", "s", 1, None, None, None)]
    found = manifest(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert manifest(spark.createDataFrame([], COLUMNS)).collect() == []


def test_a_path_leads_to_the_root(spark):
    rows = [(i, f"t{i}", "en", None, 1, None, None, None) for i in range(70)]
    found = manifest(spark.createDataFrame(rows, COLUMNS))
    assert found.where(folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
