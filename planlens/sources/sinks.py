"""Writers: curated files, delimited exports, bucketed and managed tables.

Jobs replace their outputs on rerun (``mode("overwrite")``) so a second run
neither fails nor doubles rows; :func:`insert_into` still appends when asked,
as a managed table fed by repeated inserts should.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .feeds import read_delimited

SCHEMA_FOLDER = "_schema"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Writes a dataset to ``path`` (Parquet by default), replacing it."""
    df.write.mode(mode).format(fmt).save(path)


# Written for NULL so that an empty string and a missing value stay apart
# (the convention of Hive's text tables).  A value that is itself this text
# reads back as NULL.
NULL_MARKER = "\\N"


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite",
                    header: bool = False) -> None:
    """Writes quoted comma-separated text with the schema stored beside it.

    Every field is quoted and inner quotes are doubled, so commas, quotes and
    outer spaces survive a round trip; NULL is written as ``\\N`` so it does
    not come back as an empty string.  The schema goes, as JSON, into the
    ``_schema`` sub-folder, which Spark's file readers skip because of its
    leading underscore; it is written with Spark itself so the same code works
    on any file system the cluster uses.
    """
    (df.write.mode(mode)
     .option("quoteAll", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("header", header)
     .option("nullValue", NULL_MARKER)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    spark = df.sparkSession
    schema_doc = spark.createDataFrame([(df.schema.json(),)], "schema string")
    schema_doc.coalesce(1).write.mode("overwrite").text(f"{path}/{SCHEMA_FOLDER}")


def read_stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema written beside a delimited export."""
    doc = spark.read.text(f"{path}/{SCHEMA_FOLDER}").first()[0]
    return T.StructType.fromJson(json.loads(doc))


def read_delimited_export(spark: SparkSession, path: str, header: bool = False,
                          multi_line: bool = False) -> DataFrame:
    """Reads a delimited export back with the schema stored beside it."""
    return read_delimited(spark, path, read_stored_schema(spark, path), header=header,
                          multi_line=multi_line, null_value=NULL_MARKER)


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Stores ``df`` in a table with one folder for each value of ``by``, replacing the folders of its own values.

    Folders of other values stay untouched.  The rebalance gives each value to as few writer tasks as its
    size allows, and to several if it is large.
    """
    (df.hint("rebalance", by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path))


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a table stored in folders by value.

    The schema is given, because Spark would otherwise guess a type from the folder names and turn '0015' into 15.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_bucketed(df: DataFrame, table: str, location: str, by: str = "county_fips",
                   buckets: int = 64) -> None:
    """Stores ``df`` as a table clustered by ``by`` into ``buckets`` buckets.

    Rows are first redistributed on the bucket column so each task writes
    one file per bucket it holds, instead of every task writing a file for
    every bucket.  The redistribution is a rebalance, not a plain repartition:
    adaptive execution may split a hot bucket (one county holding a large
    share of all rows) over several tasks, each writing its own file of that
    bucket, rather than leaving it to a single task.  A query filtered to one
    value of ``by`` then reads only that bucket's files.
    """
    (df.hint("rebalance", buckets, by)
     .write.mode("overwrite")
     .option("path", location)
     .bucketBy(buckets, by)
     .sortBy(by)
     .saveAsTable(table))


def create_table_if_absent(spark: SparkSession, table: str, columns: list[tuple[str, str]],
                           fmt: str = "parquet") -> None:
    """Declares a managed table unless it already exists."""
    cols = ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {fmt}")


def insert_into(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Appends (or overwrites) rows into an existing table by column position.

    Values are cast to the table's declared types, e.g. a BIGINT count into a
    DOUBLE column.
    """
    df.write.insertInto(table, overwrite=overwrite)
