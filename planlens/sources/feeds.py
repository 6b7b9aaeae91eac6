"""Readers for the raw feeds, the curated datasets and the collected posts.

Every reader applies an explicit schema.  The plan feeds are all strings and
bind by position when they come as delimited text; the posts are nested JSON
declared by the collector.  Tables stored as Parquet are read by name from a
root folder (``{root}/{name}.parquet``), so column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import (
    DEFAULT_KEYWORDS,
    RAW_BENEFIT_SCHEMA,
    RAW_GEOGRAPHY_SCHEMA,
    RAW_PLAN_SCHEMA,
    RAW_SCHEMAS,
    RAW_STAR_SCHEMA,
    SENTIMENT_LABEL_SCHEMA,
    TWEET_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Reads the Parquet table ``name`` under ``root``, optionally with a schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_raw_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one of the four raw plan feeds with its declared all-string schema."""
    return read_table(spark, root, name, RAW_SCHEMAS[name])


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   header: bool = False, multi_line: bool = False,
                   null_value: str = "") -> DataFrame:
    """Reads quoted comma-separated text by position with an explicit schema.

    Fields may be quoted, with inner quotes doubled (``"x, ""y"" z"``).  Values
    keep their outer spaces; an empty field (or ``null_value``) reads as NULL.  A short row is
    padded with NULLs and surplus fields are dropped.  With ``header`` the first
    line of each file is skipped; header lines inside the data stay data rows,
    which the cleaning rules remove by value.  ``multi_line`` allows quoted line
    breaks but stops Spark from splitting a file between tasks, so it is off
    unless the data needs it.
    """
    if isinstance(paths, str):
        paths = [paths]
    return (spark.read.schema(schema)
            .option("header", header)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("nullValue", null_value)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", True)
            .csv(list(paths)))


def read_plan_feed(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """The plan-by-county feed: 75 string columns, possibly split over files."""
    return read_delimited(spark, paths, RAW_PLAN_SCHEMA, **options)


def read_service_feed(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """The benefit-sentence feed: 8 string columns."""
    return read_delimited(spark, path, RAW_BENEFIT_SCHEMA, **options)


def read_geography_feed(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """The county and ZIP feed: 5 string columns."""
    return read_delimited(spark, path, RAW_GEOGRAPHY_SCHEMA, **options)


def read_star_feed(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """The contract star-rating feed: 5 string columns."""
    return read_delimited(spark, path, RAW_STAR_SCHEMA, **options)


def read_tweets_json(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Collected posts as JSON lines with the declared nested schema.

    Unknown keys are ignored, missing keys read as NULL and a broken line
    becomes an all-NULL row (permissive mode), which later steps drop.
    """
    return spark.read.schema(TWEET_SCHEMA).option("mode", "PERMISSIVE").json(path)


def parse_posts(lines: DataFrame) -> DataFrame:
    """Posts read from lines of JSON text (column ``value``) with the declared nested schema.

    ``broken_line`` holds the text of a line that isn't one JSON object of that schema or that has none
    of its fields, such as a cut line, two objects in one line, or a notice without a post.  It is NULL for
    posts.  Blank lines are skipped.
    """
    # Inside another object, text that follows a line's own object makes the line unreadable.
    wrapped = F.concat(F.lit('{"post":'), F.col("value"), F.lit("}"))
    declared = T.StructType([T.StructField("post", TWEET_SCHEMA), T.StructField("unread", T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unread"}
    found = [F.col(f"line.post.{c}").isNotNull() for c in TWEET_SCHEMA.names]
    any_field = found[0]
    for field in found[1:]:
        any_field = any_field | field
    is_post = F.col("line.unread").isNull() & any_field
    return (lines.where(F.trim("value") != "").select("value", F.from_json(wrapped, declared, options).alias("line"))
            .select("line.post.*", F.when(~F.coalesce(is_post, F.lit(False)), F.col("value")).alias("broken_line")))


def read_tweets(spark: SparkSession, root: str) -> DataFrame:
    """The collected posts stored as a table, with the declared nested schema."""
    return read_table(spark, root, "tweets", TWEET_SCHEMA)


def read_sentiment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Hand sentiment labels of posts (tweet_id, sentiment, labeled_at)."""
    return read_table(spark, root, "tweet_sentiment_labels", SENTIMENT_LABEL_SCHEMA)


def read_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The insurer keyword table: one string column ``word``."""
    return read_table(spark, root, "insurer_keywords").select("word")


def keyword_table(spark: SparkSession, words: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """A keyword table built from a list, spelled exactly as given."""
    schema = T.StructType([T.StructField("word", T.StringType(), False)])
    return spark.createDataFrame([(w,) for w in words], schema)
