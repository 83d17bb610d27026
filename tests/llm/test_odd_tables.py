"""Extra columns whose names clash with the operators' own, empty tables, and texts that are read in parts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm import graded_quality, language_id, license_scan, mixing, quality_rules

CLASHES = ("mix", "scan", "statistics", "quality", "a.b", "words", "size", "label")


def test_extra_columns_pass_through(spark):
    rows = [(i, f"text {i} " * (20 + i), "en", "s", *CLASHES) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHES))
    measured = docs.select("*", quality_rules.text_statistics("text").alias("_measured"))
    found = (
        mixing.mix(docs, lambda s: mixing.cyclic_weights(s, mixing.TURNS), into="found"), license_scan.scan(docs, into="found"),
        quality_rules.judge(measured, statistics="_measured", into="found"))
    for table in found:
        assert table.where("found is not null").select(*[F.col(f"`{c}`") for c in docs.columns]).exceptAll(docs).count() == 0 and table.count() == 30
    # Without another name, the result takes the place of the column.
    assert license_scan.scan(docs).select("scan.n_words").first()[0] == 40


def test_parts_of_a_text_count_as_the_whole():
    draw = random.Random(6)
    for _ in range(200):
        text = "".join(draw.choices("abÉ .ΣİÅ漢", k=draw.randint(0, 60)))
        whole = language_id._counted(text, 1000)
        for part in (1, 2, 7):
            assert all(np.array_equal(a, b) for a, b in zip(whole, language_id._counted(text, part)))


def test_grades_without_two_ratings(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    for grade, expected in ((None, (0.0, 0.0)), (1, (1.0, 0.0)), (2, (2.0, 1.0))):
        model = graded_quality.learn(docs.withColumn("grade", F.lit(grade).cast("int")))
        got = docs.select(graded_quality.grade_of("text", model, 2).alias("g")).select("g.*").collect()
        assert all(np.allclose(tuple(r), expected, atol=1e-6) for r in got)
    assert docs.where("false").select(graded_quality.grade_of("text", model, 2)).count() == 0
