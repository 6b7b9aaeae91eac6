"""Readers and writers: delimited text, nested posts, tables and buckets."""

import json
import os

from pyspark.sql import functions as F

from planlens.plans import curation
from planlens.schemas import RAW_STAR_SCHEMA
from planlens.sources import feeds, sinks


def test_delimited_read_by_position(spark, scratch):
    path = os.path.join(scratch, "star.csv")
    # Made-up rows, some deliberately malformed.
    with open(path, "w", encoding="utf-8") as f:
        f.write('"H1","x, ""y"" z","4","3.5","English"\n')   # quoted comma and quotes
        f.write("H2,short\n")                               # too few fields
        f.write("H3,a,b,c,English,surplus\n")               # too many fields
        f.write("Contract_ID,Summary_Score,Star_Rating_Current,Star_Rating_Previous,"
                "lang_dscrptn\n")                           # header inside the data
        f.write(" H4 ,,5,,English\n")                       # outer spaces, empty fields
    got = feeds.read_star_feed(spark, path).collect()
    assert tuple(got[0]) == ("H1", 'x, "y" z', "4", "3.5", "English")
    assert tuple(got[1]) == ("H2", "short", None, None, None)
    assert tuple(got[2]) == ("H3", "a", "b", "c", "English")
    assert got[3]["contract_id"] == "Contract_ID"
    assert tuple(got[4]) == (" H4 ", None, "5", None, "English")


def test_multiline_option(spark, scratch):
    path = os.path.join(scratch, "star.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('H1,"two\nlines",4,3,English\n')
    assert feeds.read_delimited(spark, path, RAW_STAR_SCHEMA).count() == 2
    one = feeds.read_delimited(spark, path, RAW_STAR_SCHEMA, multi_line=True).collect()
    assert len(one) == 1 and one[0]["summary_score"] == "two\nlines"


def test_delimited_export_round_trip(spark, scratch):
    rows = [("a, b", ' "q" ', "", None, "año 🙂")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string")
    path = os.path.join(scratch, "export")
    sinks.write_delimited(df, path)
    sinks.write_delimited(df, path)
    back = sinks.read_delimited_export(spark, path)
    assert back.schema == df.schema
    assert [tuple(r) for r in back.collect()] == rows


def test_tweets_json_reader(spark, scratch):
    path = os.path.join(scratch, "posts.json")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up posts: an unknown key, a missing key and a broken line.
        f.write(json.dumps({"id": 1, "text": "hi", "extra": 5,
                            "user": {"screen_name": "a", "followers_count": 2}}) + "\n")
        f.write(json.dumps({"id": 2}) + "\n")
        f.write('{"id": 3, "text": \n')
    got = feeds.read_tweets_json(spark, path).orderBy(F.col("id").asc_nulls_last()).collect()
    assert got[0]["text"] == "hi" and got[0]["user"]["followers_count"] == 2
    assert got[1]["text"] is None
    assert all(v is None for v in got[2])


def test_etl_replaces_outputs(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = {name: feeds.read_raw_feed(spark, root, name) for name in curation.CLEANERS_FEEDS}
    first = {r[0]: r[1] for r in curation.run_etl(spark, raw, scratch).collect()}
    second = {r[0]: r[1] for r in curation.run_etl(spark, raw, scratch).collect()}
    assert first == second
    assert first["plan_county"] == spark.read.parquet(f"{scratch}/plan_county").count()


def test_register_twice(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = {name: feeds.read_raw_feed(spark, root, name) for name in curation.CLEANERS_FEEDS}
    curation.run_etl(spark, raw, scratch)
    a = sorted(tuple(r) for r in curation.register_tables(spark, scratch, "io_test").collect())
    b = sorted(tuple(r) for r in curation.register_tables(spark, scratch, "io_test").collect())
    assert a == b
    assert spark.sql("SELECT count(*) FROM io_test.plan_county").first()[0] == dict(a)[
        "plan_county"]


def test_insert_into_appends_and_casts(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS io_test")
    table = "io_test.presence_" + os.path.basename(scratch).replace("-", "_")
    sinks.create_table_if_absent(spark, table, [("provider", "STRING"), ("presence", "DOUBLE")])
    rows = spark.createDataFrame([("Aetna", 2), ("HUMANA", 1)], "word string, n bigint")
    sinks.insert_into(rows, table)
    assert spark.table(table).count() == 2
    sinks.insert_into(rows, table)
    assert spark.table(table).count() == 4
    assert dict(spark.table(table).dtypes)["presence"] == "double"
    sinks.insert_into(rows, table, overwrite=True)
    sinks.insert_into(rows, table, overwrite=True)
    assert spark.table(table).count() == 2


def test_bucketed_table_prunes_to_one_bucket(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS io_test")
    rows = [(f"H{i}", "001", "0", "Org", "Plan", "HMO", f"{i % 50:05d}") for i in range(500)]
    df = spark.createDataFrame(rows, "contract_id string, plan_id string, segment_id string, "
                                     "org_name string, plan_name string, plan_type string, "
                                     "county_fips string")
    table = "io_test.bucketed_" + os.path.basename(scratch).replace("-", "_")
    sinks.write_bucketed(df, table, os.path.join(scratch, "b"))
    sinks.write_bucketed(df, table, os.path.join(scratch, "b"))
    stored = spark.table(table)
    assert stored.count() == 500
    # Spark only keeps a bucketed scan for a plain filter when automatic
    # bucketed-scan removal is off; joins and aggregations on the bucket key
    # keep it anyway.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        one = stored.where(F.col("county_fips") == "00007")
        assert one.count() == 10
        plan = one._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 64" in plan
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
