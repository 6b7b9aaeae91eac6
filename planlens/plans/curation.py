"""The curation job and the storage it feeds.

Raw feeds go in, four curated datasets come out (``plan_county``,
``plan_service``, ``county_name``, ``star_rating``).  Each is a
read-filter-project-write pipeline with no shuffle.  Outputs are replaced on
rerun; row counts are computed by Spark from what was written, not from the
driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning
from ..schemas import CURATED_COLUMNS, PLAN_COUNTY_COLUMNS, string_schema
from ..sources.feeds import read_plan_feed
from ..sources.sinks import write_table

CLEANERS = {
    "plan_county": ("raw_plan_county", cleaning.clean_plans),
    "plan_service": ("raw_benefit", cleaning.clean_services),
    "county_name": ("raw_geography", cleaning.clean_county_names),
    "star_rating": ("raw_star_summary", cleaning.clean_star_ratings),
}

# Names of the raw feeds the curation job reads.
CLEANERS_FEEDS = [feed for feed, _ in CLEANERS.values()]


def curated_datasets(raw: Mapping[str, DataFrame | list[DataFrame]]) -> dict[str, DataFrame]:
    """The four curated datasets from raw feeds keyed by feed name.

    The plan feed may be a list of frames (files split by county code); their
    cleaned rows are concatenated with repeats kept.
    """
    out = {}
    for dataset, (feed, clean) in CLEANERS.items():
        frames = raw[feed]
        if isinstance(frames, DataFrame):
            frames = [frames]
        out[dataset] = cleaning.union_plans(*[clean(f) for f in frames])
    return out


def row_counts(spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet",
               name_col: str = "dataset") -> DataFrame:
    """One row per dataset with the number of rows stored at its path."""
    frames = [spark.read.format(fmt).load(path).groupBy()
              .agg(F.count("*").alias("row_count"))
              .select(F.lit(name).alias(name_col), "row_count")
              for name, path in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_etl(spark: SparkSession, raw: Mapping[str, DataFrame | list[DataFrame]], out_root: str,
            fmt: str = "parquet") -> DataFrame:
    """Cleans the raw feeds and writes the four curated datasets under ``out_root``.

    Each dataset is replaced if it exists.  Returns (dataset, row_count) read
    back from the written files.
    """
    paths = {}
    for name, df in curated_datasets(raw).items():
        path = f"{out_root.rstrip('/')}/{name}"
        write_table(df, path, fmt)
        paths[name] = path
    return row_counts(spark, paths, fmt)


def curate_plan_files(spark: SparkSession, paths: Sequence[str], path: str) -> DataFrame:
    """Curates the plan feed from the delimited files it is delivered in, and stores it as one dataset.

    The files are read by position as text.  Each begins with a line of column names, which the cleaning
    rules drop.  How the rows are split over the files makes no difference.  The dataset at ``path`` is
    replaced; it is returned as stored.
    """
    cleaned = [cleaning.clean_plans(read_plan_feed(spark, p)) for p in paths]
    write_table(cleaning.union_plans(*cleaned), path)
    return spark.read.schema(string_schema(PLAN_COUNTY_COLUMNS)).parquet(path)


def register_tables(spark: SparkSession, root: str, database: str = "plan_compare",
                    fmt: str = "parquet") -> DataFrame:
    """Makes the four curated folders under ``root`` queryable as tables.

    Creates the database and each table only if absent, so registering again
    is harmless; a table that already exists is pointed at ``root`` and its
    cached file listing refreshed.  Returns each table's row count, counted
    through SQL.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, columns in CURATED_COLUMNS.items():
        cols = ", ".join(f"{c} STRING" for c in columns)
        location = f"{root.rstrip('/')}/{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) "
                  f"USING {fmt} LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {database}.{name}")
    union = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {database}.{name}"
        for name in CURATED_COLUMNS)
    return spark.sql(union)


def quarantine_feeds(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rejected rows of every raw feed with the first rule each one fails."""
    frames = [cleaning.quarantine(df, feed) for feed, df in raw.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def run_quarantine(spark: SparkSession, raw: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Writes the curated datasets and a quarantine table of rejected rows.

    Returns the quarantine table read back.
    """
    run_etl(spark, raw, out_root)
    path = f"{out_root.rstrip('/')}/quarantine"
    write_table(quarantine_feeds(raw), path)
    return spark.read.parquet(path)


def upsert_by_key(current: DataFrame, batch: DataFrame,
                  key: list[str] = ("contract_id", "plan_id", "segment_id", "county_fips"),
                  columns: list[str] = PLAN_COUNTY_COLUMNS) -> DataFrame:
    """Merges a batch into a table: one row per key, the batch winning.

    Keys present in the batch take one of the batch's rows; keys only in the
    table keep one of theirs.  Merging the same batch again changes nothing.
    """
    key = list(key)
    newest = batch.select(*columns).dropDuplicates(key)
    kept = current.select(*columns).join(newest.select(*key), key, "left_anti").dropDuplicates(key)
    return newest.unionByName(kept)


KEY_BUCKET = "key_bucket"


def key_bucket(key: list[str], buckets: int):
    """Partition name of a row: a hash of its key columns modulo ``buckets``, and ``buckets``."""
    number = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets))
    return F.concat(number.cast("string"), F.lit(f"-of-{buckets}"))


def write_keyed_table(df: DataFrame, path: str,
                      key: list[str] = ("contract_id", "plan_id", "segment_id", "county_fips"),
                      buckets: int = 64) -> None:
    """Writes a table partitioned by a hash of its key, ready for merges.

    All rows of one key live in one partition folder, so a merge rewrites only
    the partitions its batch touches.  The rebalance lets adaptive execution
    split a partition that holds a hot key over several writer tasks.
    """
    key = list(key)
    (df.withColumn(KEY_BUCKET, key_bucket(key, buckets))
     .hint("rebalance", KEY_BUCKET)
     .write.mode("overwrite").partitionBy(KEY_BUCKET).parquet(path))


def upsert_table(spark: SparkSession, path: str, batch: DataFrame,
                 key: list[str] = ("contract_id", "plan_id", "segment_id", "county_fips"),
                 columns: list[str] = PLAN_COUNTY_COLUMNS) -> DataFrame:
    """Merges ``batch`` into the keyed table at ``path`` (see :func:`write_keyed_table`).

    Only the hash partitions that hold batch keys are read (partition pruning),
    merged and rewritten (dynamic partition overwrite); the rest of the table
    is untouched.  The merged partitions are checkpointed first, so the rewrite
    does not read the files it replaces.  Running the same merge again gives
    the same table.  Returns the table without its partition column.
    """
    key = list(key)
    stored = spark.read.parquet(path).select(KEY_BUCKET).first()
    buckets = int(stored[0].rpartition("-")[2]) if stored else 64  # as the table was written
    incoming = batch.select(*columns).withColumn(KEY_BUCKET, key_bucket(key, buckets))
    touched = [r[0] for r in incoming.select(KEY_BUCKET).distinct().collect()]
    current = spark.read.parquet(path).where(F.col(KEY_BUCKET).isin(touched))
    merged = upsert_by_key(current, incoming, key, [*columns, KEY_BUCKET]).checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(KEY_BUCKET).parquet(path))
    return spark.read.parquet(path).select(*columns)


def row_round_trip_report(source: DataFrame, read_back: DataFrame, feed: str) -> DataFrame:
    """Rows read back from a file and how many equal a source row.

    Rows are compared as multisets of their values, with '' and NULL taken as
    equal (delimited text cannot tell them apart).  Each row is keyed by the
    SHA-256 digest of its JSON text, so rows of any width shuffle as 32-byte
    keys with their counts, and matching is an equi-join of per-row counts.
    """
    def keyed(df: DataFrame) -> DataFrame:
        vals = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns]
        digest = F.unhex(F.sha2(F.to_json(F.struct(*vals)), 256))
        return df.select(digest.alias("row")).groupBy("row").agg(F.count("*").alias("n"))

    src = keyed(source).withColumnRenamed("n", "n_src")
    back = keyed(read_back).withColumnRenamed("n", "n_back")
    joined = back.join(src, "row", "left")
    return joined.agg(
        F.sum("n_back").cast("long").alias("rows_read"),
        F.sum(F.least(F.col("n_back"), F.coalesce(F.col("n_src"), F.lit(0)))).cast("long")
        .alias("rows_matching"),
    ).select(F.lit(feed).alias("feed"), "rows_read", "rows_matching")
