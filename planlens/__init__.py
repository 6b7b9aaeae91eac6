"""planlens: compare health insurance plans with Spark.

Cleans raw plan, benefit, geography and rating feeds into curated tables,
reads premiums, copays and coinsurance out of benefit text, ranks and searches
plans by county, cost and coverage, and measures how often each insurer is
mentioned in collected social posts.

The building blocks are importable from here; ready-made jobs over a folder
of tables are in :mod:`planlens.jobs`.
"""

from .functions.prices import register_sql_functions, with_coinsurance, with_copay, with_premium
from .operators.cleaning import (
    clean_county_names,
    clean_plans,
    clean_services,
    clean_star_ratings,
    union_plans,
)
from .operators.joins import join_keyword_mentions, join_plan_benefits
from .plans.curation import register_tables, run_etl
from .plans.mentions import mention_counts, top_providers, tweet_texts
from .plans.ranking import (
    diabetes_or_mental_plans,
    diabetes_plans,
    distinct_plans,
    doctor_copay_plans,
    filter_benefits,
    filter_county,
    free_ambulance_plans,
    lowest_premium_plans,
    max_cost_per_plan,
)
from .sources.feeds import keyword_table as provider_keywords
from .sources.feeds import read_geography_feed, read_plan_feed, read_service_feed, read_star_feed
from .sources.feeds import read_tweets_json as read_tweets
from .sources.sinks import insert_into, write_bucketed, write_delimited

__all__ = [
    "clean_county_names", "clean_plans", "clean_services", "clean_star_ratings",
    "diabetes_or_mental_plans", "diabetes_plans", "distinct_plans", "doctor_copay_plans",
    "filter_benefits", "filter_county", "free_ambulance_plans", "insert_into",
    "join_keyword_mentions", "join_plan_benefits", "lowest_premium_plans", "max_cost_per_plan",
    "mention_counts", "provider_keywords", "read_geography_feed", "read_plan_feed",
    "read_service_feed", "read_star_feed", "read_tweets", "register_sql_functions",
    "register_tables", "run_etl", "top_providers", "tweet_texts", "union_plans",
    "with_coinsurance", "with_copay", "with_premium", "write_bucketed", "write_delimited",
]
