"""Every job with a SQL statement of its result, compared on two scales of the tables.

The SQL runs on DuckDB over the raw tables; it is written independently of
the DataFrame code.
"""

import math

import pytest
from compare import data_dir, duckdb_rows, same_rows

from planlens import jobs
from planlens.plans import comparison_sql as C
from planlens.plans import market_sql as M
from planlens.plans import mentions_sql as T
from planlens.plans import ranking_sql as R

CASES = {
    "clean_plan_county": (jobs.clean_plan_county, R.CLEAN_PLAN_COUNTY_SQL),
    "clean_plan_benefits": (jobs.clean_plan_benefits, R.CLEAN_PLAN_BENEFITS_SQL),
    "clean_county_names": (jobs.clean_county_names, R.CLEAN_COUNTY_NAMES_SQL),
    "clean_star_ratings": (jobs.clean_star_ratings, R.CLEAN_STAR_RATINGS_SQL),
    "curate_raw_feeds": (jobs.curate_raw_feeds, M.CURATED_ROW_COUNTS_SQL),
    "curated_delimited_export": (jobs.curated_delimited_export, R.CLEAN_PLAN_BENEFITS_SQL),
    "register_curated_tables": (jobs.register_curated_tables, M.REGISTERED_TABLE_COUNTS_SQL),
    "bucket_plans_by_county": (jobs.bucket_plans_by_county, R.CLEAN_PLAN_COUNTY_SQL),
    "append_mention_counts": (jobs.append_mention_counts, T.APPEND_MENTION_COUNTS_SQL),
    "insurer_family_components": (jobs.insurer_family_components,
                                  M.INSURER_FAMILY_COMPONENTS_SQL),
    "identical_benefit_designs": (jobs.identical_benefit_designs,
                                  M.IDENTICAL_BENEFIT_DESIGNS_SQL),
    "county_competition_index": (jobs.county_competition_index, M.COUNTY_COMPETITION_INDEX_SQL),
    "plan_type_mix": (jobs.plan_type_mix, M.PLAN_TYPE_MIX_SQL),
    "special_needs_plans_by_county": (jobs.special_needs_plans_by_county,
                                      M.SPECIAL_NEEDS_PLANS_BY_COUNTY_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, M.DUPLICATE_ROW_REPORT_SQL),
    "premium_histogram": (jobs.premium_histogram, R.PREMIUM_HISTOGRAM_SQL),
    "county_name_lookup": (jobs.county_name_lookup, M.COUNTY_NAME_LOOKUP_SQL),
    "read_tweets": (jobs.read_tweets, T.READ_TWEETS_SQL),
    "tweet_texts": (jobs.tweet_texts, T.TWEET_TEXTS_SQL),
    "insurer_keyword_list": (jobs.insurer_keyword_list, T.INSURER_KEYWORD_LIST_SQL),
    "insurer_mention_pairs": (jobs.insurer_mention_pairs, T.INSURER_MENTION_PAIRS_SQL),
    "insurer_mention_counts": (jobs.insurer_mention_counts, T.INSURER_MENTION_COUNTS_SQL),
    "top_insurer_mentions": (jobs.top_insurer_mentions, T.TOP_INSURER_MENTIONS_SQL),
    "insurer_mentions_any_case": (jobs.insurer_mentions_any_case,
                                  T.INSURER_MENTIONS_ANY_CASE_SQL),
    "daily_insurer_mentions": (jobs.daily_insurer_mentions, T.DAILY_INSURER_MENTIONS_SQL),
    "streaming_insurer_mentions": (jobs.streaming_insurer_mentions,
                                   T.HOURLY_INSURER_MENTIONS_SQL),
    "plan_benefit_join": (jobs.plan_benefit_join, R.PLAN_BENEFIT_JOIN_SQL),
    "plan_benefit_join_by_segment": (jobs.plan_benefit_join_by_segment,
                                     R.PLAN_BENEFIT_JOIN_BY_SEGMENT_SQL),
    "max_premium_per_plan": (jobs.max_premium_per_plan, R.MAX_PREMIUM_PER_PLAN_SQL),
    "distinct_plan_keys": (jobs.distinct_plan_keys, R.DISTINCT_PLAN_KEYS_SQL),
    "cheapest_plans_per_county": (jobs.cheapest_plans_per_county,
                                  R.CHEAPEST_PLANS_PER_COUNTY_SQL),
    "county_premium_summary": (jobs.county_premium_summary, R.COUNTY_PREMIUM_SUMMARY_SQL),
    "county_plan_counts": (jobs.county_plan_counts, M.COUNTY_PLAN_COUNTS_SQL),
    "org_market_footprint": (jobs.org_market_footprint, M.ORG_MARKET_FOOTPRINT_SQL),
    "state_plan_summary": (jobs.state_plan_summary, M.STATE_PLAN_SUMMARY_SQL),
    "lowest_premium_plans": (jobs.lowest_premium_plans, R.LOWEST_PREMIUM_PLANS_SQL),
    "lowest_premium_plans_by_segment": (jobs.lowest_premium_plans_by_segment,
                                        R.LOWEST_PREMIUM_PLANS_BY_SEGMENT_SQL),
    "doctor_copay_plans": (jobs.doctor_copay_plans, R.DOCTOR_COPAY_PLANS_SQL),
    "highest_doctor_copay_plans": (jobs.highest_doctor_copay_plans,
                                   R.HIGHEST_DOCTOR_COPAY_PLANS_SQL),
    "free_ambulance_plans": (jobs.free_ambulance_plans, R.FREE_AMBULANCE_PLANS_SQL),
    "explicitly_free_ambulance_plans": (jobs.explicitly_free_ambulance_plans,
                                        R.EXPLICITLY_FREE_AMBULANCE_PLANS_SQL),
    "diabetes_plans": (jobs.diabetes_plans, R.DIABETES_PLANS_SQL),
    "diabetes_or_mental_plans": (jobs.diabetes_or_mental_plans, R.DIABETES_OR_MENTAL_PLANS_SQL),
    "plans_in_county": (jobs.plans_in_county, R.PLANS_IN_COUNTY_SQL),
    "benefits_by_category_or_keyword": (jobs.benefits_by_category_or_keyword,
                                        R.BENEFITS_BY_CATEGORY_OR_KEYWORD_SQL),
    "benefit_premium": (jobs.benefit_premium, R.BENEFIT_PREMIUM_SQL),
    "benefit_copay": (jobs.benefit_copay, R.BENEFIT_COPAY_SQL),
    "benefit_coinsurance": (jobs.benefit_coinsurance, R.BENEFIT_COINSURANCE_SQL),
    "benefit_coinsurance_either_form": (jobs.benefit_coinsurance_either_form,
                                        R.BENEFIT_COINSURANCE_EITHER_FORM_SQL),
    "benefit_prices_sql": (jobs.benefit_prices_sql, R.BENEFIT_PRICES_SQL),
    "unparseable_benefit_amounts": (jobs.unparseable_benefit_amounts,
                                    R.UNPARSEABLE_BENEFIT_AMOUNTS_SQL),
    "price_parse_profile": (jobs.price_parse_profile, M.PRICE_PARSE_PROFILE_SQL),
    "quarantine_rejected_rows": (jobs.quarantine_rejected_rows, M.QUARANTINE_REASON_SQL),
    "orphan_benefit_rows": (jobs.orphan_benefit_rows, M.ORPHAN_BENEFIT_ROWS_SQL),
    "plans_missing_category": (jobs.plans_missing_category, M.PLANS_MISSING_CATEGORY_SQL),
    "counties_without_plans": (jobs.counties_without_plans, M.COUNTIES_WITHOUT_PLANS_SQL),
    "zip_plan_lookup": (jobs.zip_plan_lookup, M.ZIP_PLAN_LOOKUP_SQL),
    "plan_search_by_cost_coverage": (jobs.plan_search_by_cost_coverage,
                                     R.PLAN_SEARCH_BY_COST_COVERAGE_SQL),
    "plan_benefit_matrix": (jobs.plan_benefit_matrix, M.PLAN_BENEFIT_MATRIX_SQL),
    "star_rated_plans": (jobs.star_rated_plans, R.STAR_RATED_PLANS_SQL),
    "star_rating_changes": (jobs.star_rating_changes, M.STAR_RATING_CHANGES_SQL),
    "top_hashtags": (jobs.top_hashtags, T.TOP_HASHTAGS_SQL),
    "follower_weighted_mentions": (jobs.follower_weighted_mentions,
                                   T.FOLLOWER_WEIGHTED_MENTIONS_SQL),
    "retweet_inclusive_mentions": (jobs.retweet_inclusive_mentions,
                                   T.RETWEET_INCLUSIVE_MENTIONS_SQL),
    "insurer_sentiment_share": (jobs.insurer_sentiment_share, T.INSURER_SENTIMENT_SHARE_SQL),
    "plans_of_top_mentioned_insurers": (jobs.plans_of_top_mentioned_insurers,
                                        T.PLANS_OF_TOP_MENTIONED_INSURERS_SQL),
    "weekly_mention_trend": (jobs.weekly_mention_trend, T.WEEKLY_MENTION_TREND_SQL),
    "plan_value_ranking": (jobs.plan_value_ranking, R.PLAN_VALUE_RANKING_SQL),
    "join_key_skew": (jobs.join_key_skew, M.JOIN_KEY_SKEW_SQL),
    "county_benefit_coverage": (jobs.county_benefit_coverage, R.COUNTY_BENEFIT_COVERAGE_SQL),
    "premium_outliers_by_county": (jobs.premium_outliers_by_county,
                                   R.PREMIUM_OUTLIERS_BY_COUNTY_SQL),
    "best_tradeoff_plans_by_county": (jobs.best_tradeoff_plans_by_county,
                                      C.BEST_TRADEOFF_PLANS_BY_COUNTY_SQL),
    "regional_benefit_benchmarks": (jobs.regional_benefit_benchmarks,
                                    C.REGIONAL_BENEFIT_BENCHMARKS_SQL),
    "insurer_scorecard": (jobs.insurer_scorecard, C.INSURER_SCORECARD_SQL),
    "publish_plan_comparison": (jobs.publish_plan_comparison, C.PLAN_COMPARISON_SQL),
    "renewal_premium_changes": (jobs.renewal_premium_changes, C.RENEWAL_PREMIUM_CHANGES_SQL),
    "benefit_changes_between_years": (jobs.benefit_changes_between_years,
                                      C.BENEFIT_CHANGES_BETWEEN_YEARS_SQL),
    "plan_crosswalk_between_years": (jobs.plan_crosswalk_between_years,
                                     C.PLAN_CROSSWALK_BETWEEN_YEARS_SQL),
    "load_benefit_years": (jobs.load_benefit_years, C.BENEFIT_YEARS_SQL),
}

ORDERED = {
    "lowest_premium_plans", "lowest_premium_plans_by_segment", "doctor_copay_plans",
    "highest_doctor_copay_plans", "free_ambulance_plans", "explicitly_free_ambulance_plans",
    "diabetes_plans", "diabetes_or_mental_plans", "top_insurer_mentions", "top_hashtags",
    "star_rated_plans", "join_key_skew",
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_dir(scale)
    df = job(spark, root)
    cols, expected = duckdb_rows(root, sql)
    assert list(df.columns) == cols
    ok, msg = same_rows(df.collect(), expected, ordered=name in ORDERED)
    assert ok, msg


def _relative_errors(actual, exact):
    return [abs(actual[k] - v) / v for k, v in exact.items() if v]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_posters_within_bounds(spark, scale):
    root = data_dir(scale)
    got = {r["word"]: r["posters"] for r in jobs.approx_distinct_posters(spark, root).collect()}
    exact = dict(duckdb_rows(root, T.DISTINCT_POSTERS_SQL)[1])
    assert got.keys() == exact.keys()
    errors = _relative_errors(got, exact)
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_plans_per_state_within_bounds(spark, scale):
    root = data_dir(scale)
    got = {r["state_code"]: r["plans"] for r in jobs.approx_plans_per_state(spark, root).collect()}
    exact = dict(duckdb_rows(root, M.PLANS_PER_STATE_SQL)[1])
    assert got.keys() == exact.keys()
    errors = _relative_errors(got, exact)
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", SCALES)
def test_premium_quartiles_within_rank_error(spark, scale):
    root = data_dir(scale)
    got = jobs.county_premium_quantiles_approx(spark, root).collect()
    _, premiums = duckdb_rows(root, R.MAX_PREMIUM_PER_PLAN_SQL)
    by_county = {}
    for county, _, _, prem in premiums:
        if prem is not None:
            by_county.setdefault(county, []).append(prem)
    assert {r["county_fips"] for r in got} == set(by_county)
    for r in got:
        values = sorted(by_county[r["county_fips"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert r[col] in values
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, r[col])]
            allowed = max(1.0, 0.01 * n)
            assert any(abs(rank - q * n) <= allowed + 1 for rank in ranks), (r, q)
