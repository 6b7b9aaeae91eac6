"""Structured Streaming jobs over the collected posts.

Posts arrive as files in a folder; the jobs read them with ``readStream``,
keep their progress in a checkpoint folder, and can be stopped and restarted
at any point without losing or double-counting rows.  ``start_*`` functions
return the running query for continuous operation (a processing-time
trigger); ``run_*``/``ingest_posts`` use ``trigger(availableNow=True)``: every
file present at start is processed, in as many micro-batches as the rate
limits ask for, and the query then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tweet_time
from ..operators.joins import join_keyword_mentions
from ..schemas import TWEET_SCHEMA


def post_stream(spark: SparkSession, path: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts read as a stream from ``path``, a folder or a pattern that matches files or folders.

    Spark streams from folders alone; as a pattern (``posts.parque[t]``) the path of a table
    works whether it is one file or a folder of part files.
    """
    reader = spark.readStream.schema(TWEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def hourly_mention_counts(posts: DataFrame, keywords: DataFrame,
                          lateness: str = "72 hours") -> DataFrame:
    """Streaming counts of text rows per UTC hour and keyword.

    The keyword table is static and read once, so each
    micro-batch matches words inside the rows without a join; the
    watermark lets rows arrive up to ``lateness`` behind the newest event time
    and still count in their own hour, and lets Spark drop the state of hours
    that can no longer change.
    """
    rows = (posts.select(tweet_time("created_at").alias("ts"), "text")
            .where(F.col("ts").isNotNull() & F.col("text").isNotNull()))
    pairs = join_keyword_mentions(rows, keywords)
    return (pairs.withWatermark("ts", lateness)
            .groupBy(F.window("ts", "1 hour").alias("w"), "word")
            .agg(F.count("*").alias("mentions"))
            .select(F.col("w.start").alias("window_start"), "word", "mentions"))


def start_hourly_mentions(posts: DataFrame, keywords: DataFrame, out: str, checkpoint: str,
                          lateness: str = "72 hours", every: str | None = "1 minute"):
    """Starts the hourly counts and returns the running ``StreamingQuery``.

    Each micro-batch writes the hours it changed (update mode) into its own
    ``batch=<id>`` folder, overwriting it if the batch is replayed after a
    failure, so the output is exactly-once; :func:`latest_counts` reads the
    current answer.  ``every=None`` processes what is available and stops.
    """
    counts = hourly_mention_counts(posts, keywords, lateness)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if every is None else \
        writer.trigger(processingTime=every)
    return writer.start()


def run_hourly_mentions(posts: DataFrame, keywords: DataFrame, out: str, checkpoint: str,
                        lateness: str = "72 hours") -> DataFrame:
    """Runs the hourly counts to the end of the available input and returns
    the count of every hour and keyword."""
    start_hourly_mentions(posts, keywords, out, checkpoint, lateness, every=None) \
        .awaitTermination()
    return latest_counts(posts.sparkSession, out)


def latest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final count per hour and keyword from the per-batch outputs."""
    written = spark.read.parquet(out)
    return (written.groupBy("window_start", "word")
            .agg(F.max_by("mentions", "batch").alias("mentions")))


def start_post_ingest(posts: DataFrame, out: str, checkpoint: str,
                      every: str | None = "1 minute", resend_window: str | None = None):
    """Starts appending each post id once to a curated post table.

    Rows with NULL id are dropped; ``dropDuplicates`` keeps the ids already
    seen in the checkpointed state store, so a copy arriving in a later
    micro-batch, or after a restart, is not written again.  That state holds
    every id ever seen.  When resends are known to come within a bounded
    delay of the post's time, ``resend_window`` (for example ``"72 hours"``)
    keeps an id only until the event-time watermark passes it
    (``dropDuplicatesWithinWatermark``), so the state stays bounded.  The
    file sink commits each batch atomically through its metadata log.
    Returns the running ``StreamingQuery``; ``every=None`` processes what is
    available and stops.
    """
    rows = (posts.where(F.col("id").isNotNull())
            .select("id", tweet_time("created_at").alias("created_at"),
                    F.col("user.screen_name").alias("screen_name"), "text"))
    if resend_window is None:
        curated = rows.dropDuplicates(["id"])
    else:
        curated = (rows.withWatermark("created_at", resend_window)
                   .dropDuplicatesWithinWatermark(["id"]))
    writer = (curated.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("path", out))
    writer = writer.trigger(availableNow=True) if every is None else \
        writer.trigger(processingTime=every)
    return writer.start()


def ingest_posts(posts: DataFrame, out: str, checkpoint: str,
                 resend_window: str | None = None) -> DataFrame:
    """Ingests all available posts and returns the curated post table."""
    start_post_ingest(posts, out, checkpoint, every=None,
                      resend_window=resend_window).awaitTermination()
    return posts.sparkSession.read.parquet(out)
