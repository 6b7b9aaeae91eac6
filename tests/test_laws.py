"""Invariants the jobs promise, checked on the odd-rows tables."""

from collections import Counter

from compare import data_dir
from pyspark.sql import functions as F

from planlens import jobs
from planlens.operators import cleaning
from planlens.plans import curation, market, mentions
from planlens.sources import feeds


def test_any_case_mentions_ignore_letter_case(spark):
    root = data_dir("odd")
    tweets = feeds.read_tweets(spark, root)
    keywords = feeds.read_keywords(spark, root)
    base = sorted(tuple(r) for r in mentions.mentions_any_case(tweets, keywords).collect())
    upper_text = tweets.withColumn("text", F.upper("text"))
    lower_words = keywords.withColumn("word", F.lower("word"))
    changed = {r["word"].lower(): r["posts"] for r in
               mentions.mentions_any_case(upper_text, lower_words).collect()}
    assert {w.lower(): n for w, n in base} == changed
    assert len(base) == keywords.count()


def test_segment_pairs_are_a_subset_of_all_pairs(spark):
    root = data_dir("odd")
    by_segment = Counter(tuple(r) for r in jobs.plan_benefit_join_by_segment(spark, root).collect())
    every = Counter(
        (r["contract_id"], r["plan_id"], r["segment_id"], r["org_name"], r["plan_name"],
         r["plan_type"], r["county_fips"], r["category"], r["category_code"], r["benefit"])
        for r in jobs.plan_benefit_join(spark, root).collect()
        if r["service_segment_id"] == r["segment_id"])
    assert by_segment == every


def test_price_profile_counts_add_up(spark):
    for r in jobs.price_parse_profile(spark, data_dir("odd")).collect():
        assert r["rows"] == r["zero_copay"] + r["positive_copay"] + r["null_copay"]


def test_kept_and_rejected_rows_make_up_every_feed(spark):
    root = data_dir("odd")
    raw = jobs.raw_feeds(spark, root)
    rejected = Counter(r["feed"] for r in curation.quarantine_feeds(raw).collect())
    kept = {
        "raw_plan_county": cleaning.clean_plans(raw["raw_plan_county"]).count(),
        "raw_benefit": cleaning.clean_services(raw["raw_benefit"]).count(),
        "raw_geography": cleaning.clean_county_names(raw["raw_geography"]).count(),
        "raw_star_summary": cleaning.clean_star_ratings(raw["raw_star_summary"]).count(),
    }
    for feed, df in raw.items():
        assert kept[feed] + rejected[feed] == df.count(), feed


def test_competition_index_bounds(spark):
    rows = market.county_competition_index(jobs.curated_plans(spark, data_dir("odd"))).collect()
    assert rows
    for r in rows:
        assert 0 < r["hhi"] <= 1 + 1e-12
        assert 1 / r["orgs"] - 1e-12 <= r["hhi"]


def test_counties_without_plans_are_not_offered(spark):
    root = data_dir("odd")
    offered = {r[0] for r in jobs.curated_plans(spark, root).select("county_fips").collect()}
    missing = jobs.counties_without_plans(spark, root).collect()
    assert all(r["county_fips"] not in offered for r in missing)


def test_deduplicated_posts_have_distinct_ids(spark):
    root = data_dir("odd")
    out = jobs.dedupe_tweets(spark, root)
    ids = feeds.read_tweets(spark, root).where("id IS NOT NULL").select("id").distinct().count()
    assert out.count() == out.select("id").distinct().count() == ids


def test_coverage_shares_are_fractions_of_all_plan_keys(spark):
    root = data_dir("odd")
    keys = (jobs.curated_plans(spark, root).select("county_fips", "org_name", "plan_name")
            .distinct().groupBy("county_fips").count().collect())
    per_county = {r["county_fips"]: r["count"] for r in keys}
    for r in jobs.county_benefit_coverage(spark, root).collect():
        assert r["plan_keys"] == per_county[r["county_fips"]]
        for name in ("ambulance", "diabetes", "mental", "doctor"):
            assert 0.0 <= r[f"share_{name}"] <= 1.0


def test_premium_outliers_lie_above_their_county_median(spark):
    for r in jobs.premium_outliers_by_county(spark, data_dir("odd")).collect():
        assert r["mad"] > 0 and r["robust_z"] > 3.5 and r["prem"] > r["county_median"]
