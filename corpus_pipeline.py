"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept, is written as Parquet and read again, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jaccard_join, language_id, mixing, packing, quality_rules
from strata.llm.common import written


def _columns(docs: DataFrame) -> list:
    """A table's own columns, whatever their names."""
    return [F.col(f"`{c}`") for c in docs.columns]


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents with a language; those without text or letters go."""
    found = language_id.language_of(F.col("text"), language_id.learn_profiles(docs))
    return docs.where(found["lang"] != language_id.UNDETERMINED)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents within the fixed limits and near the usual texts of their language and source."""
    measured = docs.select("*", quality_rules.text_statistics("text").alias("_statistics"))
    judged = quality_rules.judge(measured, statistics="_statistics", into="_quality")
    return judged.where("_quality.kept").select(*_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that is linked by at least 80 % common 5-word shingles: the one with the smallest id."""
    found = jaccard_join.near_duplicates(docs)
    kept = written(found.where("id = component or n = 0 or id is null").select(F.col("id").alias("_kept")).distinct(), "kept-documents")
    return docs.dropDuplicates(["doc_id", "text"]).join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as its source's share asks for: not at all, once, or up to three times."""
    mixed = mixing.mix(docs, lambda sources: mixing.cyclic_weights(sources, mixing.TURNS), into="_mix")
    return mixed.where("_mix.copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_mix.copies"))).select(*_columns(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
