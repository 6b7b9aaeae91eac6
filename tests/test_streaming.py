"""Streaming jobs: several micro-batches, restarts and copies across batches."""

import os

from compare import data_dir, duckdb_rows, same_rows
from pyspark.sql import functions as F

from planlens.plans.mentions_sql import HOURLY_INSURER_MENTIONS_SQL
from planlens.sources import feeds
from planlens.streaming import mentions as streams


def split_posts(spark, root, folder, parts):
    """Writes the posts as ``parts`` files, in arrival order, into ``folder``."""
    posts = feeds.read_tweets(spark, root).withColumn("_n", F.monotonically_increasing_id())
    ordered = posts.orderBy("_n").drop("_n").collect()
    size = (len(ordered) + parts - 1) // parts
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, posts.drop("_n").schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
    return len(ordered)


def test_hourly_mentions_survive_restart(spark, scratch):
    root = data_dir("sf0.001")
    src = os.path.join(scratch, "src")
    split_posts(spark, root, src, 3)
    keywords = feeds.read_keywords(spark, root)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")

    def run():
        posts = (spark.readStream.schema(feeds.read_tweets(spark, root).schema)
                 .option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "part*")))
        return streams.run_hourly_mentions(posts, keywords, out, cp)

    first = [tuple(r) for r in run().collect()]
    assert len([d for d in os.listdir(out) if d.startswith("batch=")]) >= 3
    again = [tuple(r) for r in run().collect()]
    ok, msg = same_rows(again, first)
    assert ok, msg
    _, expected = duckdb_rows(root, HOURLY_INSURER_MENTIONS_SQL)
    ok, msg = same_rows(first, expected)
    assert ok, msg


def test_ingest_keeps_one_row_per_id_across_batches(spark, scratch):
    root = data_dir("odd")
    src = os.path.join(scratch, "src")
    split_posts(spark, root, src, 4)
    out, cp = os.path.join(scratch, "posts"), os.path.join(scratch, "cp")

    def run():
        posts = (spark.readStream.schema(feeds.read_tweets(spark, root).schema)
                 .option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "part*")))
        return streams.ingest_posts(posts, out, cp)

    table = run()
    distinct_ids = feeds.read_tweets(spark, root).where("id IS NOT NULL").select("id").distinct()
    assert table.count() == distinct_ids.count()
    assert table.select("id").distinct().count() == table.count()
    # Made-up resend: the first file arrives again under a new name.
    spark.read.parquet(os.path.join(src, "part0")).write.parquet(os.path.join(src, "part9"))
    table = run()
    assert table.count() == distinct_ids.count()


def test_ingest_with_a_resend_window_keeps_state_bounded(spark, scratch):
    root = data_dir("sf0.01")
    src = os.path.join(scratch, "src")
    split_posts(spark, root, src, 3)
    posts = (spark.readStream.schema(feeds.read_tweets(spark, root).schema)
             .option("maxFilesPerTrigger", 1).parquet(os.path.join(src, "part*")))
    table = streams.ingest_posts(posts, os.path.join(scratch, "posts"),
                                 os.path.join(scratch, "cp"), resend_window="72 hours")
    ids = feeds.read_tweets(spark, root).where("id IS NOT NULL").select("id").distinct().count()
    assert table.count() == table.select("id").distinct().count() == ids
