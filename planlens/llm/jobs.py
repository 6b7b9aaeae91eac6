"""Ready-made text jobs over a folder of tables; each takes the session and the folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planlens.session import run_folder

from .class_model import score_texts, train_class_model
from .codes import compress_vectors
from .decontaminate import benchmark_overlap
from .language import identify_language, train_language_model
from .packing import pack_documents
from .passages import remove_repeated_passages
from .quality import judge_quality
from .rows import stored, tokenizer_file
from .similar import similar_documents
from .token_files import read_token_files, write_token_files
from .tokens import token_counts
from .toxicity import score_toxicity, train_toxicity_model, with_labels


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _held_out(parts: int) -> Column:
    """Marks one part in ``parts`` of the documents, picked by their id, on which a model is tested."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == 2


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places all documents in training sequences of 1,024 tokens."""
    return pack_documents(_documents(spark, root), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Removes passages of 35 words and more that occur more than once; digests of what is left."""
    kept = remove_repeated_passages(_documents(spark, root), width=35, joined=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def store_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of all documents to seekable files and reads them back."""
    path = run_folder(spark, "token-files")
    write_token_files(_documents(spark, root), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups documents whose sets of three-word shingles agree by 90 percent or more."""
    return similar_documents(_documents(spark, root), percent=90, shingle=3).select("doc_id", "n_shingles", "component_id")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Counts the tokens of all documents and marks those beyond 2,048."""
    return token_counts(_documents(spark, root), tokenizer_file("word_bpe_49k.json"), limit=2048)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Finds benchmark passages of 13 words in all documents."""
    found = benchmark_overlap(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), window=13, percent=5)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judges all documents by their own quality and that of their source."""
    return judge_quality(_documents(spark, root))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicts the language of all documents; a quarter of them is held out from learning."""
    docs = _documents(spark, root).select("doc_id", "text", "lang", _held_out(4).alias("held_out"))
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores all documents with a word model; a seventh of them is held out from learning."""
    docs = _documents(spark, root).select("doc_id", "text", _held_out(7).alias("held_out"))
    model, counts = train_class_model(docs.where(~F.col("held_out")))
    return score_texts(docs, model, counts, ["doc_id", "held_out"])


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes all embeddings in eight parts; errors of each vector and each label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    coded = stored(coded.select("vec_id", "label", "code", "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).hint("rebalance")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def score_toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores all documents for toxicity; a quarter of them is held out from learning."""
    docs = _documents(spark, root).select("doc_id", "text", _held_out(4).alias("held_out"))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity_model(with_labels(docs.where(~F.col("held_out")), labels))
    return score_toxicity(docs, model).drop("text")
