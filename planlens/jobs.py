"""Ready-to-run jobs over a folder of tables.

Each job takes a session and the folder holding the tables
(``{root}/raw_plan_county.parquet`` ...), reads what it needs with explicit
schemas, and returns a DataFrame.  Only the insurer keywords and single values,
such as a chosen ZIP code or a total, reach the driver while a plan is built;
the jobs that run in rounds also count what changed.  Jobs that store
results write them under the shared work folder of the session (see
:mod:`planlens.session`).  Run one from the command line with
``python -m planlens JOB ROOT``.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import prices
from .operators import cleaning, joins
from .plans import (
    benefits,
    comparison,
    curation,
    designs,
    market,
    mentions,
    network,
    ranking,
    sentiment,
    years,
)
from .schemas import RAW_BENEFIT_SCHEMA
from .session import run_folder, work_root
from .sources import feeds, sinks
from .streaming import mentions as streams


def curated_plans(spark: SparkSession, root: str) -> DataFrame:
    """Curated plan-by-county rows, cleaned from the raw feed on the fly."""
    return cleaning.clean_plans(feeds.read_raw_feed(spark, root, "raw_plan_county"))


def curated_services(spark: SparkSession, root: str) -> DataFrame:
    """Curated benefit sentences, cleaned from the raw feed on the fly."""
    return cleaning.clean_services(feeds.read_raw_feed(spark, root, "raw_benefit"))


def curated_county_names(spark: SparkSession, root: str) -> DataFrame:
    """County code and name pairs, cleaned from the raw feed on the fly."""
    return cleaning.clean_county_names(feeds.read_raw_feed(spark, root, "raw_geography"))


def curated_star_ratings(spark: SparkSession, root: str) -> DataFrame:
    """English star-rating rows, cleaned from the raw feed on the fly."""
    return cleaning.clean_star_ratings(feeds.read_raw_feed(spark, root, "raw_star_summary"))


# --- curation -------------------------------------------------------------

def clean_plan_county(spark: SparkSession, root: str) -> DataFrame:
    """Curated plan-by-county rows."""
    return curated_plans(spark, root)


def clean_plan_benefits(spark: SparkSession, root: str) -> DataFrame:
    """Curated English benefit sentences."""
    return curated_services(spark, root)


def clean_county_names(spark: SparkSession, root: str) -> DataFrame:
    """County code and name pairs, one per ZIP row."""
    return curated_county_names(spark, root)


def clean_star_ratings(spark: SparkSession, root: str) -> DataFrame:
    """English star-rating rows."""
    return curated_star_ratings(spark, root)


# --- plan reports ---------------------------------------------------------

def lowest_premium_plans(spark: SparkSession, root: str) -> DataFrame:
    """The five lowest-premium plan keys of county 97701."""
    return ranking.lowest_premium_plans(curated_plans(spark, root), curated_services(spark, root))


def lowest_premium_plans_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """As lowest_premium_plans, pairing plans with benefits of the same segment."""
    return ranking.lowest_premium_plans(curated_plans(spark, root), curated_services(spark, root),
                                        match_segment=True)


def doctor_copay_plans(spark: SparkSession, root: str) -> DataFrame:
    """The five lowest largest-doctor-copay plan keys of county 97701."""
    return ranking.doctor_copay_plans(curated_plans(spark, root), curated_services(spark, root))


def highest_doctor_copay_plans(spark: SparkSession, root: str) -> DataFrame:
    """The five highest doctor-copay plan keys of county 97701."""
    return ranking.highest_doctor_copay_plans(curated_plans(spark, root),
                                              curated_services(spark, root))


def free_ambulance_plans(spark: SparkSession, root: str) -> DataFrame:
    """Five plan keys, in county order, with an ambulance copay reading as zero."""
    return ranking.free_ambulance_plans(curated_plans(spark, root), curated_services(spark, root))


def explicitly_free_ambulance_plans(spark: SparkSession, root: str) -> DataFrame:
    """As free_ambulance_plans, but only explicit zero amounts or 'You pay nothing'."""
    return ranking.free_ambulance_plans(curated_plans(spark, root), curated_services(spark, root),
                                        explicit_only=True)


def diabetes_plans(spark: SparkSession, root: str) -> DataFrame:
    """Five plan keys of county 25003 with a diabetes benefit."""
    return ranking.diabetes_plans(curated_plans(spark, root), curated_services(spark, root))


def diabetes_or_mental_plans(spark: SparkSession, root: str) -> DataFrame:
    """Five plan keys of county 25003 with a diabetes or mental-health benefit."""
    return ranking.diabetes_or_mental_plans(curated_plans(spark, root),
                                            curated_services(spark, root))


def distinct_plan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every plan key with at least one matching benefit sentence."""
    return ranking.distinct_plan_keys(curated_plans(spark, root), curated_services(spark, root))


def max_premium_per_plan(spark: SparkSession, root: str) -> DataFrame:
    """Largest monthly premium of every plan key in every county."""
    return ranking.plan_key_premiums(curated_plans(spark, root), curated_services(spark, root))


def plans_in_county(spark: SparkSession, root: str) -> DataFrame:
    """Curated plan rows of county 97701."""
    return ranking.plans_in_county(curated_plans(spark, root))


def cheapest_plans_per_county(spark: SparkSession, root: str) -> DataFrame:
    """The five lowest-premium plan keys of every county."""
    return ranking.cheapest_plans_per_county(curated_plans(spark, root),
                                             curated_services(spark, root))


def county_premium_summary(spark: SparkSession, root: str) -> DataFrame:
    """Premium statistics of the plan keys of each county."""
    return ranking.county_premium_summary(curated_plans(spark, root),
                                          curated_services(spark, root))


def county_premium_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate premium quartiles per county."""
    return ranking.county_premium_quantiles_approx(curated_plans(spark, root),
                                                   curated_services(spark, root))


def premium_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Plan keys per ten-dollar premium bin."""
    return ranking.premium_histogram(curated_plans(spark, root), curated_services(spark, root))


def zip_plan_lookup(spark: SparkSession, root: str, zip_code: str | None = None) -> DataFrame:
    """Plan keys available in one ZIP code with their premium.

    Without ``zip_code`` the smallest ZIP code of the geography feed is used.
    """
    geo = cleaning.valid_geography_rows(feeds.read_raw_feed(spark, root, "raw_geography"))
    if zip_code is None:
        zip_code = geo.where("zip_code IS NOT NULL").agg({"zip_code": "min"}).first()[0]
    return ranking.zip_plan_lookup(geo, curated_plans(spark, root), curated_services(spark, root),
                                   zip_code)


def plan_search_by_cost_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Plans of county 97701 with premium <= 50, doctor copay <= 40, covering 5 and 16."""
    return ranking.plan_search_by_cost_coverage(curated_plans(spark, root),
                                                curated_services(spark, root))


def star_rated_plans(spark: SparkSession, root: str) -> DataFrame:
    """Plan keys of county 97701 with their contract's current star rating."""
    return ranking.star_rated_plans(curated_plans(spark, root), curated_star_ratings(spark, root))


# --- benefit prices -------------------------------------------------------

def benefit_premium(spark: SparkSession, root: str) -> DataFrame:
    """Every curated benefit row with its monthly premium."""
    return prices.with_premium(curated_services(spark, root))


def benefit_copay(spark: SparkSession, root: str) -> DataFrame:
    """Every curated benefit row with its copay."""
    return prices.with_copay(curated_services(spark, root))


def benefit_coinsurance(spark: SparkSession, root: str) -> DataFrame:
    """Every curated benefit row with its coinsurance percentage."""
    return prices.with_coinsurance(curated_services(spark, root))


def benefit_coinsurance_either_form(spark: SparkSession, root: str) -> DataFrame:
    """Coinsurance that also accepts a trailing percent sign."""
    return prices.with_coinsurance(curated_services(spark, root), trailing_percent=True)


def benefit_prices_sql(spark: SparkSession, root: str) -> DataFrame:
    """All three prices computed by a SQL statement through the session functions."""
    return benefits.prices_through_sql(spark, curated_services(spark, root))


def unparseable_benefit_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Benefit rows whose premium, copay or coinsurance cannot be read."""
    return benefits.unparseable_amounts(curated_services(spark, root))


def price_parse_profile(spark: SparkSession, root: str) -> DataFrame:
    """Zero, positive and unreadable copays per benefit category."""
    return benefits.price_parse_profile(curated_services(spark, root))


def benefits_by_category_or_keyword(spark: SparkSession, root: str) -> DataFrame:
    """Benefit rows of category 8 or 16, or naming diabetes or mental health."""
    return ranking.filter_benefits(curated_services(spark, root), ["8", "16"],
                                   ["diabetes", "mental"], require_both=False)


def plan_benefit_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per plan segment with its largest copay in five key categories."""
    return benefits.plan_benefit_matrix(curated_services(spark, root))


def plan_benefit_join(spark: SparkSession, root: str) -> DataFrame:
    """Every plan row paired with every benefit sentence of its contract and plan."""
    return joins.join_plan_benefits(curated_plans(spark, root), curated_services(spark, root))


def plan_benefit_join_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Plan rows paired with benefit sentences of the same segment."""
    return joins.join_plan_benefits(curated_plans(spark, root), curated_services(spark, root),
                                    match_segment=True)


# --- storage --------------------------------------------------------------

def raw_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw plan feeds, read with their declared all-string schemas."""
    return {name: feeds.read_raw_feed(spark, root, name)
            for name in ("raw_plan_county", "raw_benefit", "raw_geography", "raw_star_summary")}


def curate_raw_feeds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Writes the four curated datasets and returns their row counts."""
    out_root = out_root or run_folder(spark, "curated")
    return curation.run_etl(spark, raw_feeds(spark, root), out_root)


def register_curated_tables(spark: SparkSession, root: str,
                            out_root: str | None = None) -> DataFrame:
    """Curates the feeds, registers the four datasets as tables, counts through SQL."""
    out_root = out_root or run_folder(spark, "curated")
    curation.run_etl(spark, raw_feeds(spark, root), out_root)
    return curation.register_tables(spark, out_root, database=catalog_database(spark))


def quarantine_rejected_rows(spark: SparkSession, root: str,
                             out_root: str | None = None) -> DataFrame:
    """Writes curated datasets and a quarantine table; returns the rejected rows."""
    out_root = out_root or run_folder(spark, "curated")
    return curation.run_quarantine(spark, raw_feeds(spark, root), out_root)


def curated_delimited_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Exports curated benefit rows as quoted CSV with their schema; reads them back."""
    path = path or run_folder(spark, "plan_service_csv")
    sinks.write_delimited(curated_services(spark, root), path)
    return sinks.read_delimited_export(spark, path)


def bucket_plans_by_county(spark: SparkSession, root: str, location: str | None = None,
                           table: str | None = None) -> DataFrame:
    """Stores curated plans in 64 buckets on county; returns the stored rows."""
    location = location or run_folder(spark, "plan_county_bucketed")
    table = table or f"{catalog_database(spark)}.plan_county_bucketed"
    sinks.write_bucketed(curated_plans(spark, root), table, location)
    return spark.table(table)


def catalog_database(spark: SparkSession, name: str = "plan_compare") -> str:
    """A catalog database whose managed data lives under the shared work folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} "
              f"LOCATION '{work_root(spark)}/planlens/warehouse/{name}.db'")
    return name


# --- posts and mentions ---------------------------------------------------

def read_tweets(spark: SparkSession, root: str) -> DataFrame:
    """Posts read with the declared nested schema, with the used fields flattened."""
    return mentions.flatten_tweets(feeds.read_tweets(spark, root))


def tweet_texts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the text of every post to a text table and returns it."""
    path = path or run_folder(spark, "tweet_texts")
    sinks.write_table(mentions.tweet_texts(feeds.read_tweets(spark, root)), path)
    return spark.read.parquet(path)


def insurer_keyword_list(spark: SparkSession, root: str) -> DataFrame:
    """The insurer keyword table, spelled exactly as stored."""
    return feeds.read_keywords(spark, root)


def insurer_mention_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each post text paired with every insurer keyword it contains."""
    return mentions.mention_pairs(mentions.tweet_texts(feeds.read_tweets(spark, root)),
                                  feeds.read_keywords(spark, root))


def insurer_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Post texts mentioning each insurer keyword, as a double."""
    return mentions.mention_counts(mentions.tweet_texts(feeds.read_tweets(spark, root)),
                                   feeds.read_keywords(spark, root))


def top_insurer_mentions(spark: SparkSession, root: str, out_root: str | None = None,
                         k: int = 5) -> DataFrame:
    """The five most mentioned insurers; the keyword, text and presence tables
    are written on the way (and replaced on rerun)."""
    out_root = (out_root or run_folder(spark, "mentions")).rstrip("/")
    sinks.write_table(feeds.read_keywords(spark, root), f"{out_root}/words")
    sinks.write_table(mentions.tweet_texts(feeds.read_tweets(spark, root)), f"{out_root}/texts")
    presence = mentions.mention_counts(spark.read.parquet(f"{out_root}/texts"),
                                       spark.read.parquet(f"{out_root}/words"))
    sinks.write_table(presence, f"{out_root}/presence")
    return mentions.top_presence(spark.read.parquet(f"{out_root}/presence"), k)


def append_mention_counts(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Appends mention counts twice to a managed (provider, presence) table by position."""
    table = table or f"{catalog_database(spark)}.tweet_presence_{uuid.uuid4().hex}"
    sinks.create_table_if_absent(spark, table, [("provider", "STRING"), ("presence", "DOUBLE")])
    counts = (mentions.mention_counts(mentions.tweet_texts(feeds.read_tweets(spark, root)),
                                      feeds.read_keywords(spark, root))
              .select("word", F.col("presence").cast("long").alias("count")))
    sinks.insert_into(counts, table)
    sinks.insert_into(counts, table)
    return spark.table(table)


def insurer_mentions_any_case(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per insurer, ignoring letter case; all keywords listed."""
    return mentions.mentions_any_case(feeds.read_tweets(spark, root),
                                      feeds.read_keywords(spark, root))


def dedupe_tweets(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id."""
    return mentions.dedupe_tweets(feeds.read_tweets(spark, root))


def daily_insurer_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per day and insurer keyword."""
    return mentions.daily_mentions(feeds.read_tweets(spark, root), feeds.read_keywords(spark, root))


def follower_weighted_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Posts, follower reach and accounts per insurer keyword."""
    return mentions.follower_weighted_mentions(feeds.read_tweets(spark, root),
                                               feeds.read_keywords(spark, root))


def retweet_inclusive_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions in a post's own text or in the text it reshares."""
    return mentions.retweet_inclusive_mentions(feeds.read_tweets(spark, root),
                                               feeds.read_keywords(spark, root))


def approx_distinct_posters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct accounts mentioning each insurer."""
    return mentions.approx_distinct_posters(feeds.read_tweets(spark, root),
                                            feeds.read_keywords(spark, root))


def insurer_sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    """Hand-label shares among labelled posts mentioning each insurer."""
    return mentions.sentiment_share(feeds.read_tweets(spark, root),
                                    feeds.read_sentiment_labels(spark, root),
                                    feeds.read_keywords(spark, root))


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most used hashtags over distinct posts."""
    return mentions.top_hashtags(feeds.read_tweets(spark, root))


def approx_top_mentioned_words(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent words of all post texts."""
    return mentions.top_words(feeds.read_tweets(spark, root))


def plans_of_top_mentioned_insurers(spark: SparkSession, root: str) -> DataFrame:
    """Plan keys of the organisations behind the five most mentioned insurers."""
    top = mentions.top_providers(feeds.read_tweets(spark, root),
                                 feeds.read_keywords(spark, root), 5)
    return mentions.plans_of_top_insurers(top, curated_plans(spark, root))


# --- market and data quality ----------------------------------------------

def valid_plan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw plan rows that pass the plan rules, with all 75 columns."""
    return cleaning.valid_plan_rows(feeds.read_raw_feed(spark, root, "raw_plan_county"))


def valid_geography_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw geography rows that pass the county-name rules, with all columns."""
    return cleaning.valid_geography_rows(feeds.read_raw_feed(spark, root, "raw_geography"))


def county_plan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plan segments and organisations per county, with its name."""
    return market.county_plan_counts(curated_plans(spark, root), curated_county_names(spark, root))


def org_market_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Counties, contracts, plan segments and rows per organisation."""
    return market.org_market_footprint(curated_plans(spark, root))


def county_competition_index(spark: SparkSession, root: str) -> DataFrame:
    """Herfindahl index of organisations' plan shares per county."""
    return market.county_competition_index(curated_plans(spark, root))


def plan_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plan segments per county and plan type."""
    return market.plan_type_mix(curated_plans(spark, root))


def special_needs_plans_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Special-needs plan segments per county with their description."""
    return market.special_needs_plans(valid_plan_rows(spark, root))


def state_plan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counties, plan segments and organisations per state."""
    return market.state_plan_summary(curated_plans(spark, root), valid_geography_rows(spark, root))


def approx_plans_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct plan segments per state."""
    return market.approx_plans_per_state(curated_plans(spark, root),
                                         valid_geography_rows(spark, root))


def county_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One display name and the ZIP row count per county."""
    return market.county_name_lookup(curated_county_names(spark, root))


def counties_without_plans(spark: SparkSession, root: str) -> DataFrame:
    """Counties of the geography feed where no curated plan is offered."""
    return market.counties_without_plans(curated_county_names(spark, root),
                                         curated_plans(spark, root))


def orphan_benefit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Benefit rows whose contract and plan match no plan row."""
    return market.orphan_benefit_rows(curated_services(spark, root), curated_plans(spark, root))


def plans_missing_category(spark: SparkSession, root: str) -> DataFrame:
    """Plan segments without an ambulance (category 5) benefit sentence."""
    return market.plans_missing_category(curated_plans(spark, root),
                                         curated_services(spark, root))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in each raw feed and in the posts."""
    tables = raw_feeds(spark, root)
    tables["tweets"] = feeds.read_tweets(spark, root)
    return market.duplicate_row_report(tables)


def star_rating_changes(spark: SparkSession, root: str) -> DataFrame:
    """Contracts whose star rating changed since the previous period."""
    return market.star_rating_changes(curated_star_ratings(spark, root))


# --- graphs, designs and models -------------------------------------------

def insurer_family_components(spark: SparkSession, root: str) -> DataFrame:
    """Contracts grouped into families sharing organisation or legal entity names."""
    return network.insurer_families(valid_plan_rows(spark, root))


def mention_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of accounts in the who-mentions-whom graph."""
    return network.mention_network_rank(feeds.read_tweets(spark, root))


def identical_benefit_designs(spark: SparkSession, root: str) -> DataFrame:
    """Plan segments sharing exactly the same set of benefit sentences."""
    return designs.identical_designs(curated_services(spark, root))


def similar_benefit_designs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of plan segments whose benefit wording is nearly the same, whatever the amounts."""
    return designs.similar_designs(curated_services(spark, root))


def plan_cost_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Plan segments clustered by their cost profile."""
    return designs.plan_cost_clusters(curated_services(spark, root), curated_plans(spark, root))


def tweet_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sentiment of every unlabelled post."""
    return sentiment.label_unlabelled_posts(feeds.read_tweets(spark, root),
                                            feeds.read_sentiment_labels(spark, root))


# --- comparisons ----------------------------------------------------------

def best_tradeoff_plans_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Plan keys that no other one of their county beats on premium, doctor copay and stars together."""
    return comparison.best_tradeoff_plans(curated_plans(spark, root), curated_services(spark, root),
                                          curated_star_ratings(spark, root))


def regional_benefit_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of copays per state and benefit category over the plans offered there."""
    return comparison.regional_benefit_benchmarks(
        curated_plans(spark, root), curated_services(spark, root), valid_geography_rows(spark, root))


def insurer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Presence, premium, rating, mentions and sentiment of every insurer brand."""
    return comparison.insurer_scorecard(
        feeds.read_keywords(spark, root), curated_plans(spark, root), curated_services(spark, root),
        curated_star_ratings(spark, root), feeds.read_tweets(spark, root), feeds.read_sentiment_labels(spark, root))


def publish_plan_comparison(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stores a table of all plan keys with premium, copays, coverage and stars, one folder per county."""
    path = path or run_folder(spark, "plan_comparison")
    return comparison.publish_comparison(
        comparison.plan_comparison(curated_plans(spark, root), curated_services(spark, root),
                                   curated_star_ratings(spark, root), curated_county_names(spark, root)), path)


# --- contract years -------------------------------------------------------

def prior_services(spark: SparkSession, root: str) -> DataFrame:
    """Curated benefit sentences of the contract year before."""
    return cleaning.clean_services(feeds.read_table(spark, root, "raw_benefit_prior", RAW_BENEFIT_SCHEMA))


def renewal_premium_changes(spark: SparkSession, root: str) -> DataFrame:
    """Last and this year's premium of every plan key, and the change."""
    return comparison.renewal_premium_changes(curated_plans(spark, root), curated_services(spark, root),
                                              prior_services(spark, root))


def benefit_changes_between_years(spark: SparkSession, root: str) -> DataFrame:
    """Plan segments whose benefit sentences changed since last year, with counts and categories."""
    return years.benefit_changes(curated_services(spark, root), prior_services(spark, root))


def plan_crosswalk_between_years(spark: SparkSession, root: str) -> DataFrame:
    """Last year's plan segments: renewed, continued under other ids, or ended."""
    return years.plan_crosswalk(curated_services(spark, root), prior_services(spark, root))


def load_benefit_years(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stores the benefits of both contract years in one table, then loads the older feed once more,
    as when it is delivered again; returns the stored rows."""
    path = path or run_folder(spark, "benefit_years")
    for feed in ("raw_benefit_prior", "raw_benefit", "raw_benefit_prior"):
        years.load_benefit_year(feeds.read_table(spark, root, feed, RAW_BENEFIT_SCHEMA), path)
    return years.read_benefit_years(spark, path)


# --- streams --------------------------------------------------------------

def streaming_insurer_mentions(spark: SparkSession, root: str,
                               out_root: str | None = None) -> DataFrame:
    """Hourly mentions per insurer, computed with the posts read as a stream."""
    out_root = (out_root or run_folder(spark, "hourly_mentions")).rstrip("/")
    posts = streams.post_stream(spark, f"{root}/tweets.parque[t]")
    return streams.run_hourly_mentions(posts, feeds.read_keywords(spark, root),
                                       f"{out_root}/counts", f"{out_root}/checkpoint")


def streaming_tweet_ingest(spark: SparkSession, root: str,
                           out_root: str | None = None) -> DataFrame:
    """Posts ingested as a stream into a table with one row per id."""
    out_root = (out_root or run_folder(spark, "post_ingest")).rstrip("/")
    posts = streams.post_stream(spark, f"{root}/tweets.parque[t]")
    return streams.ingest_posts(posts, f"{out_root}/posts", f"{out_root}/checkpoint")


# --- further reports ------------------------------------------------------

def weekly_mention_trend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts per insurer and week, with the change from the week before."""
    return mentions.weekly_mention_trend(feeds.read_tweets(spark, root),
                                         feeds.read_keywords(spark, root))


def plan_value_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Plan keys of county 97701 ranked by premium, doctor copay and stars together."""
    return ranking.plan_value_ranking(curated_plans(spark, root), curated_services(spark, root),
                                      curated_star_ratings(spark, root))


def join_key_skew(spark: SparkSession, root: str) -> DataFrame:
    """The twenty (contract, plan) keys producing the most plan/benefit pairs."""
    return market.join_key_skew(curated_plans(spark, root), curated_services(spark, root))


def county_benefit_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per county, the share of plan keys covering ambulance, diabetes, mental health
    and doctor visits."""
    return ranking.county_benefit_coverage(curated_plans(spark, root),
                                           curated_services(spark, root))


def premium_outliers_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Plan keys whose premium is far above their county's median (robust z-score > 3.5)."""
    return ranking.premium_outliers_by_county(curated_plans(spark, root),
                                              curated_services(spark, root))
