"""Loading collected posts from files of JSON lines into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TWEET_SCHEMA
from ..sources.feeds import parse_posts
from ..sources.sinks import write_table


def load_posts(spark: SparkSession, paths: str | Sequence[str], out_root: str) -> DataFrame:
    """Reads posts from text files and stores them under ``out_root``: ``posts``, and ``broken_lines`` with their text.

    Both tables are replaced, so a rerun neither fails nor doubles rows.  Repeated posts stay repeated.  Returns
    the stored posts.
    """
    lines = parse_posts(spark.read.text(paths if isinstance(paths, str) else list(paths)))
    root = out_root.rstrip("/")
    write_table(lines.where("broken_line IS NULL").drop("broken_line"), f"{root}/posts")
    write_table(lines.where("broken_line IS NOT NULL").select("broken_line"), f"{root}/broken_lines")
    return spark.read.schema(TWEET_SCHEMA).parquet(f"{root}/posts")
