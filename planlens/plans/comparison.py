"""Comparisons of plans and insurers on price, coverage and quality together.

All start from one aggregation of the benefit sentences per contract and plan
(map-side combined, so a national contract costs one row per task), which is
then carried to the plan rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.prices import with_copay, with_premium
from ..operators.joins import contains_any, join_keyword_mentions
from ..operators.skyline import PART_POINTS, skyline
from ..schemas import (
    CATEGORY_AMBULANCE,
    CATEGORY_DIABETES,
    CATEGORY_DOCTOR,
    CATEGORY_MENTAL,
    CATEGORY_PREMIUM,
    JOIN_KEY,
    PLAN_KEY,
    PREMIUM_PHRASES,
    SEGMENT_KEY,
)
from ..sources.sinks import read_partitions
from .market import county_name_lookup, plans_by_state
from .mentions import distinct_post_counts, sentiment_share
from .ranking import contract_stars, plan_key_premiums, premium_sentences


def benefit_measures(services: DataFrame) -> DataFrame:
    """Premium, copays and coverage of every (contract, plan) with a benefit sentence.

    ``prem`` is the largest premium that a premium sentence states; a copay is the largest
    of its category; both are NULL if none can be read.  ``diabetes`` and
    ``mental_health`` tell whether the category or the word occurs.
    """
    def in_category(code: str):
        return F.coalesce(F.col("category_code") == code, F.lit(False))

    is_prem = in_category(CATEGORY_PREMIUM) & contains_any("benefit", PREMIUM_PHRASES)
    return with_copay(with_premium(services)).groupBy(*JOIN_KEY).agg(
        F.max(F.when(is_prem, F.col("prem"))).alias("prem"),
        F.max(F.when(in_category(CATEGORY_DOCTOR), F.col("copay"))).alias("doctor_copay"),
        F.max(F.when(in_category(CATEGORY_AMBULANCE), F.col("copay"))).alias("ambulance_copay"),
        F.max(in_category(CATEGORY_DIABETES) | contains_any("benefit", ["diabetes"])).alias("diabetes"),
        F.max(in_category(CATEGORY_MENTAL) | contains_any("benefit", ["mental"])).alias("mental_health"))


def plan_key_measures(plans: DataFrame, services: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every plan key with its premium, copays, coverage and best star rating.

    A plan key takes the largest value among its contracts and plans.  What isn't known is NULL,
    and coverage that isn't found is false.
    """
    measures = benefit_measures(services).hint("rebalance")
    stars = contract_stars(ratings).hint("rebalance")
    joined = plans.join(measures, JOIN_KEY, "left").join(stars, "contract_id", "left")
    return joined.groupBy(*PLAN_KEY).agg(
        *[F.max(c).alias(c) for c in ("prem", "doctor_copay", "ambulance_copay")],
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("diabetes", "mental_health")],
        F.max("stars").alias("stars"))


def best_tradeoff_plans(plans: DataFrame, services: DataFrame, ratings: DataFrame,
                        part_points: int = PART_POINTS) -> DataFrame:
    """The plan keys of each county that no other one beats on premium, doctor copay and stars together.

    A plan key beats another if it is no worse in all three and better in one.  An unrated
    plan counts as worse than any rating.  Plan keys without a readable premium or doctor
    copay take no part.  Equal plan keys don't beat each other, so all of them stay.
    """
    costs = services.where(F.col("category_code").isin(CATEGORY_PREMIUM, CATEGORY_DOCTOR))
    keys = (plan_key_measures(plans, costs, ratings)
            .where(F.col("prem").isNotNull() & F.col("doctor_copay").isNotNull())
            .select(*PLAN_KEY, "prem", "doctor_copay", "stars")
            .withColumn("missed", F.coalesce(-F.col("stars"), F.lit(float("inf")))))
    measures = ["missed", "prem", "doctor_copay"]
    best = skyline(keys, ["county_fips"], measures, part_points).hint("rebalance")
    return (keys.join(best, ["county_fips", *measures], "left_semi")
            .select(*PLAN_KEY, "prem", "doctor_copay", "stars"))


def renewal_premium_changes(plans: DataFrame, services: DataFrame, prior_services: DataFrame) -> DataFrame:
    """Last and this year's premium of every plan key for which both can be read, and the change.

    Both years' sentences are reduced to one row per contract and plan before they meet the plan
    rows, which are read once.
    """
    this_year = premium_sentences(services).select(*JOIN_KEY, "prem", F.lit(None).cast("double").alias("prior_prem"))
    last_year = premium_sentences(prior_services).select(
        *JOIN_KEY, F.lit(None).cast("double").alias("prem"), F.col("prem").alias("prior_prem"))
    both = [F.max(c).alias(c) for c in ("prior_prem", "prem")]
    premiums = this_year.unionByName(last_year).groupBy(*JOIN_KEY).agg(*both).hint("rebalance")
    return (plans.join(premiums, JOIN_KEY).groupBy(*PLAN_KEY).agg(*both)
            .where(F.col("prior_prem").isNotNull() & F.col("prem").isNotNull())
            .withColumn("change", F.col("prem") - F.col("prior_prem")))


def regional_benefit_benchmarks(plans: DataFrame, services: DataFrame, geography_rows: DataFrame) -> DataFrame:
    """Typical copays per state and benefit category over the plans offered there.

    A plan is a contract and plan id; its copay in a category is the largest that can be read.  It
    counts once per state, in however many counties it is offered.  Quartiles are exact and interpolated
    between neighbours.  Plans are first counted per distinct copay, so a state's plans never meet in one task.
    """
    offered = (plans_by_state(plans.select(*JOIN_KEY, "county_fips"), geography_rows)
               .where(F.col("state_code").isNotNull()).select(*JOIN_KEY, "state_code").distinct())
    copays = (with_copay(services.where(F.col("category_code").isNotNull()))
              .groupBy(*JOIN_KEY, "category_code").agg(F.max("copay").alias("copay"))
              .where(F.col("copay").isNotNull()))
    counted = offered.join(copays, JOIN_KEY).groupBy("state_code", "category_code", "copay").agg(F.count("*").alias("n"))
    quartiles = F.percentile("copay", F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)]), F.col("n"))
    free = F.sum(F.when(F.col("copay") == 0, F.col("n")).otherwise(0))
    return (counted.groupBy("state_code", "category_code")
            .agg(F.sum("n").alias("plans"), (free / F.sum("n")).alias("free_share"), quartiles.alias("q"))
            .select("state_code", "category_code", "plans", "free_share",
                    *[F.col("q")[i].alias(name) for i, name in enumerate(("p25", "median", "p75"))]))


def insurer_scorecard(keywords: DataFrame, plans: DataFrame, services: DataFrame, ratings: DataFrame,
                      tweets: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per insurer brand: market presence, typical premium, rating, attention and sentiment.

    An organisation belongs to every brand whose word its name contains, so it may count for
    several.  Brands that nothing matches have counts of 0 and no other measures.
    """
    offers = join_keyword_mentions(plans, keywords, text_col="org_name")
    presence = offers.groupBy("word").agg(F.countDistinct(*SEGMENT_KEY).alias("plans"),
                                          F.countDistinct("county_fips").alias("counties"))
    rated = (offers.select("word", "contract_id").distinct().join(contract_stars(ratings).hint("rebalance"), "contract_id")
             .groupBy("word").agg(F.avg("stars").alias("avg_stars")))
    # Plan keys are counted per distinct premium first, which keeps a large brand's keys out of one task.
    premiums = (join_keyword_mentions(plan_key_premiums(plans, services), keywords, text_col="org_name")
                .where(F.col("prem").isNotNull()).groupBy("word", "prem").agg(F.count("*").alias("n"))
                .groupBy("word").agg(F.percentile("prem", F.lit(0.5), F.col("n")).alias("median_prem")))
    posts = distinct_post_counts(tweets, keywords)
    mood = sentiment_share(tweets, labels, keywords).select("word", "share_negative")
    out = keywords.select("word")
    for part in (presence, premiums, rated, posts, mood):
        out = out.join(part, "word", "left")
    count = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("plans", "counties", "posts")}
    return out.select("word", count["plans"], count["counties"], "median_prem", "avg_stars",
                      count["posts"], "share_negative")


def plan_comparison(plans: DataFrame, services: DataFrame, ratings: DataFrame, county_names: DataFrame) -> DataFrame:
    """Every plan key of every county with its county's name, premium, copays, coverage and stars."""
    names = county_name_lookup(county_names).select("county_fips", "county_name").hint("rebalance")
    return (plan_key_measures(plans, services, ratings).join(names, "county_fips", "left")
            .select(*PLAN_KEY, "county_name", "prem", "doctor_copay", "ambulance_copay",
                    "diabetes", "mental_health", "stars"))


def publish_comparison(compared: DataFrame, path: str) -> DataFrame:
    """Stores a :func:`plan_comparison` with one folder per county, replacing an earlier one; returns it as stored.

    A filter on ``county_fips`` then reads that county's files alone.
    """
    compared.hint("rebalance", "county_fips").write.mode("overwrite").partitionBy("county_fips").parquet(path)
    return read_partitions(compared.sparkSession, path, compared.schema)
