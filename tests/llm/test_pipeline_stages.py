"""The corpus pipeline on made-up documents: every stage runs, takes odd rows and keeps what it should."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_run_in_turn(spark):
    draw = random.Random(4)
    words = ["sea", "tree", "house", "river", "green", "walk", "stone", "light", "cloud", "road", "night", "song"]
    rows = [(i, " ".join(draw.choices(words, k=80)), "en", f"s{i % 3}", 0) for i in range(1, 61)]
    rows += [(100 + i, rows[0][1], "en", "s0", 0) for i in range(5)]  # copies of the first text
    rows += [(None, None, None, None, None), (200, "", "en", None, 0), (201, "12 34", None, "s1", 0), (202, "too short", "en", "s1", 0)]
    docs, kept = spark.createDataFrame(rows, SCHEMA), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, ""), "test-stage")
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == {*range(1, 61), *range(100, 105), 202}
    assert kept[1] == kept[0] - {202}
    assert kept[2] == set(range(1, 61))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.count() >= docs.count() > 0


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, ""), "test-stage")
        assert docs.count() == 0
