"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept and returns documents with the same
columns; the last returns the pieces of documents and their places in sequences.

    spark-submit corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.llm.decontaminate import benchmark_overlap
from planlens.llm.language import UNKNOWN, identify_language, train_language_model
from planlens.llm.packing import pack_documents
from planlens.llm.passages import remove_repeated_passages
from planlens.llm.rows import ROW, stored, tokenizer_file, with_row_key
from planlens.llm.similar import drop_near_copies
from planlens.session import build_session

#: A document goes if no language is more likely than all others together.
LEAST_SCORE = 0.5


def _bundled(docs: DataFrame) -> DataFrame:
    """Id and text beside one column that holds all others, so their names can't clash with an operator's."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _unbundled(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c if c in ("doc_id", "text") else f"others.`{c}`").alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter and those in no language that the labelled ones have."""
    found = identify_language(_bundled(docs), train_language_model(docs))
    return _unbundled(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)), docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return _unbundled(drop_near_copies(_bundled(docs)), docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes long passages that occur more than once; documents that lose nothing stay as they are."""
    cut = remove_repeated_passages(_bundled(docs))
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
    return _unbundled(cut.withColumn("others", F.col("others").withField("n_chars", length.cast("long"))), docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to a twentieth or more."""
    overlap = benchmark_overlap(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    spoilt = stored(overlap.where("contaminated").select(ROW).distinct(), "contaminated")
    return _unbundled(with_row_key(_bundled(docs), "doc_id", "text").join(spoilt, ROW, "left_anti"), docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places the documents in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents in ``root``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
