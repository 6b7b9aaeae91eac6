"""Plan reports: rank and search plans of a county by cost and coverage.

A *plan key* is ``(county_fips, org_name, plan_name)``.  Plans pair with
benefit sentences on contract and plan; every report that needs a price
reduces the sentences to one value per join key before the join
(:func:`planlens.operators.joins.join_max_cost`), and every report that only
asks whether a matching sentence exists uses a semi-join.  County filters are
applied to the plan side, where Catalyst pushes them into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prices import with_copay, with_premium
from ..operators.joins import (
    contains_any,
    join_keys,
    join_max_cost,
    plans_with_benefit,
)
from ..operators.ranking import top_k, top_k_per_group
from ..schemas import (
    CATEGORY_AMBULANCE,
    CATEGORY_DIABETES,
    CATEGORY_DOCTOR,
    CATEGORY_MENTAL,
    CATEGORY_PREMIUM,
    DEFAULT_COUNTY,
    DEFAULT_DIABETES_COUNTY,
    PLAN_KEY,
    PREMIUM_PHRASES,
)


def filter_county(df: DataFrame, county: str) -> DataFrame:
    """Rows of one county, by exact string equality ('1001' is not '01001')."""
    return df.where(F.col("county_fips") == F.lit(county))


def filter_benefits(services: DataFrame, categories: Sequence[str] = (),
                    keywords: Sequence[str] = (), require_both: bool = False) -> DataFrame:
    """Benefit rows selected by category codes and case-sensitive keywords.

    With ``require_both`` a row needs a listed category *and* a keyword; else
    either is enough.  Without keywords the category alone decides.
    """
    by_category = F.coalesce(F.col("category_code").isin(list(categories)), F.lit(False)) \
        if categories else F.lit(False)
    if not keywords:
        return services.where(by_category)
    by_keyword = contains_any("benefit", keywords)
    if require_both:
        return services.where(by_category & by_keyword)
    return services.where(by_category | by_keyword)


def premium_sentences(services: DataFrame) -> DataFrame:
    """Category-1 sentences that state a premium, each with its ``prem``."""
    rows = filter_benefits(services, [CATEGORY_PREMIUM], PREMIUM_PHRASES, require_both=True)
    return with_premium(rows)


def max_cost_per_plan(joined: DataFrame, cost: str) -> DataFrame:
    """Largest ``cost`` of each plan key (NULLs ignored; NULL if all are NULL)."""
    return joined.groupBy(*PLAN_KEY).agg(F.max(cost).alias(cost))


def distinct_plans(joined: DataFrame) -> DataFrame:
    """The distinct plan keys of plan rows (a GROUP BY with no aggregate)."""
    return joined.select(*PLAN_KEY).distinct()


def plan_key_premiums(plans: DataFrame, services: DataFrame,
                      match_segment: bool = False) -> DataFrame:
    """Largest premium of every plan key with at least one premium sentence."""
    joined = join_max_cost(plans, premium_sentences(services), "prem", match_segment)
    return max_cost_per_plan(joined, "prem")


def lowest_premium_plans(plans: DataFrame, services: DataFrame, county: str = DEFAULT_COUNTY,
                         k: int | None = 5, match_segment: bool = False) -> DataFrame:
    """The k plan keys of a county whose largest monthly premium is lowest."""
    ranked = plan_key_premiums(filter_county(plans, county), services, match_segment)
    return top_k(ranked, ["prem", *PLAN_KEY], k).select(*PLAN_KEY, "prem")


def doctor_copay_keys(plans: DataFrame, services: DataFrame,
                      match_segment: bool = False) -> DataFrame:
    """Largest doctor-visit copay of every plan key with a doctor sentence."""
    doctor = with_copay(filter_benefits(services, [CATEGORY_DOCTOR]))
    joined = join_max_cost(plans, doctor, "copay", match_segment)
    return max_cost_per_plan(joined, "copay")


def doctor_copay_plans(plans: DataFrame, services: DataFrame, county: str = DEFAULT_COUNTY,
                       k: int | None = 5, descending: bool = False,
                       match_segment: bool = False) -> DataFrame:
    """The k plan keys of a county by their largest doctor-visit copay.

    Ascending by default (the lowest of the largest copays); ``descending``
    gives the plans with the highest copay.  NULL copays come last either way.
    """
    ranked = doctor_copay_keys(filter_county(plans, county), services, match_segment)
    desc = ["copay"] if descending else []
    return top_k(ranked, ["copay", *PLAN_KEY], k, descending=desc).select(*PLAN_KEY, "copay")


def highest_doctor_copay_plans(plans: DataFrame, services: DataFrame,
                               county: str = DEFAULT_COUNTY, k: int | None = 5) -> DataFrame:
    """The k plan keys of a county with the highest doctor-visit copay, NULLs last."""
    return doctor_copay_plans(plans, services, county, k, descending=True)


def distinct_keys(plans: DataFrame, matching: DataFrame, match_segment: bool = False,
                  k: int | None = None) -> DataFrame:
    """Distinct plan keys of plan rows with a row in ``matching``, ordered."""
    keys = distinct_plans(plans_with_benefit(plans, matching, match_segment))
    return top_k(keys, PLAN_KEY, k)


def free_ambulance_plans(plans: DataFrame, services: DataFrame, k: int | None = 5,
                         explicit_only: bool = False) -> DataFrame:
    """Plan keys in any county with an ambulance sentence whose copay reads as 0.

    Ranges and sentences without a dollar amount read as 0 and so qualify.
    ``explicit_only`` also requires ``<b>You pay nothing</b>`` or a bold dollar
    amount that is itself zero, such as ``<b>$0.00</b>``.
    """
    free = (with_copay(filter_benefits(services, [CATEGORY_AMBULANCE]))
            .where(F.col("copay") == F.lit(0.0)))
    if explicit_only:
        free = free.where(
            F.col("benefit").contains("<b>You pay nothing</b>")
            | F.col("benefit").rlike("<b>[$](0+[.]?0*|[.]0+)</b>"))
    return distinct_keys(plans, free, k=k)


def diabetes_plans(plans: DataFrame, services: DataFrame,
                   county: str = DEFAULT_DIABETES_COUNTY, k: int | None = 5) -> DataFrame:
    """Plan keys of a county with a diabetes benefit: category 8 or the word."""
    rows = filter_benefits(services, [CATEGORY_DIABETES], ["diabetes"])
    return distinct_keys(filter_county(plans, county), rows, k=k)


def diabetes_or_mental_plans(plans: DataFrame, services: DataFrame,
                             county: str = DEFAULT_DIABETES_COUNTY,
                             k: int | None = 5) -> DataFrame:
    """Plan keys of a county with a diabetes or mental-health benefit.

    Category 8 or 16, or the words 'diabetes' or 'mental' (case-sensitive, so
    'supplemental' counts and 'Diabetes' alone does not).
    """
    rows = filter_benefits(services, [CATEGORY_DIABETES, CATEGORY_MENTAL],
                           ["diabetes", "mental"])
    return distinct_keys(filter_county(plans, county), rows, k=k)


def distinct_plan_keys(plans: DataFrame, services: DataFrame) -> DataFrame:
    """Every plan key with at least one matching benefit sentence."""
    return distinct_plans(plans_with_benefit(plans, services))


def plans_in_county(plans: DataFrame, county: str = DEFAULT_COUNTY) -> DataFrame:
    """Every curated plan row of one county, repeats kept."""
    return filter_county(plans, county)


def cheapest_plans_per_county(plans: DataFrame, services: DataFrame, k: int = 5) -> DataFrame:
    """The k lowest-premium plan keys of every county, numbered from 1."""
    ranked = top_k_per_group(plan_key_premiums(plans, services), ["county_fips"],
                             ["prem", "org_name", "plan_name"], k)
    return ranked.select(*PLAN_KEY, "prem", "rank")


def county_premium_summary(plans: DataFrame, services: DataFrame) -> DataFrame:
    """Count, minimum, maximum, mean and median of plan-key premiums per county."""
    prem = plan_key_premiums(plans, services).where(F.col("prem").isNotNull())
    return prem.groupBy("county_fips").agg(
        F.count("*").alias("plans"),
        F.min("prem").alias("min_prem"),
        F.max("prem").alias("max_prem"),
        F.avg("prem").alias("avg_prem"),
        F.median("prem").alias("median_prem"),
    )


def county_premium_quantiles_approx(plans: DataFrame, services: DataFrame,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of plan-key premiums per county.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its rank
    error is at most ``1 / accuracy`` of the group size, and every value it
    returns is one of the inputs.
    """
    prem = plan_key_premiums(plans, services).where(F.col("prem").isNotNull())
    q = F.percentile_approx("prem", [0.25, 0.5, 0.75], accuracy)
    return (prem.groupBy("county_fips")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("county_fips", "n",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def premium_histogram(plans: DataFrame, services: DataFrame, width: float = 10.0) -> DataFrame:
    """Number of plan keys per premium bin of ``width`` dollars."""
    prem = plan_key_premiums(plans, services).where(F.col("prem").isNotNull())
    return (prem.select((F.floor(F.col("prem") / width) * width).cast("double").alias("bin_low"))
            .groupBy("bin_low").agg(F.count("*").alias("plan_keys")))


def zip_plan_lookup(county_names_by_zip: DataFrame, plans: DataFrame, services: DataFrame,
                    zip_code: str) -> DataFrame:
    """Plan keys offered in the counties of one ZIP code, with their premium.

    ``county_names_by_zip`` is geography rows that passed the county rules
    (columns ``fips_code`` and ``zip_code``).  Plans without a premium
    sentence are kept with a NULL premium.
    """
    counties = (county_names_by_zip.where(F.col("zip_code") == F.lit(zip_code))
                .select(F.col("fips_code").alias("county_fips")).distinct())
    local = plans.join(counties, "county_fips", "left_semi")
    prem = premium_sentences(services).groupBy(*join_keys(False)).agg(F.max("prem").alias("prem"))
    return (local.join(prem, join_keys(False), "left")
            .groupBy(*PLAN_KEY).agg(F.max("prem").alias("prem")))


def plan_search_by_cost_coverage(plans: DataFrame, services: DataFrame,
                                 county: str = DEFAULT_COUNTY, max_prem: float = 50.0,
                                 max_copay: float = 40.0,
                                 required: Sequence[str] = ("5", "16")) -> DataFrame:
    """Plan keys of a county under a premium and doctor-copay ceiling that
    cover every required benefit category.

    One aggregation over the sentences computes, per join key, the premium,
    the doctor copay and a flag per required category; the plan side is then
    reduced per plan key.  A NULL premium or copay fails its ceiling.
    """
    is_prem = (F.col("category_code") == CATEGORY_PREMIUM) & contains_any("benefit", PREMIUM_PHRASES)
    aggs = [
        F.max(F.when(is_prem, F.col("prem"))).alias("prem"),
        F.max(F.when(F.col("category_code") == CATEGORY_DOCTOR, F.col("copay")))
        .alias("doctor_copay"),
    ]
    flags = [f"has_{i}" for i in range(len(required))]
    for code, flag in zip(required, flags):
        aggs.append(F.max(F.coalesce(F.col("category_code") == code, F.lit(False))).alias(flag))
    services = services.where(F.col("category_code").isin(CATEGORY_PREMIUM, CATEGORY_DOCTOR, *required))
    per_key = with_copay(with_premium(services)).groupBy(*join_keys(False)).agg(*aggs)
    joined = filter_county(plans, county).join(per_key, join_keys(False), "inner")
    grouped = joined.groupBy(*PLAN_KEY).agg(
        F.max("prem").alias("prem"), F.max("doctor_copay").alias("doctor_copay"),
        *[F.max(f).alias(f) for f in flags])
    cond = (F.col("prem") <= max_prem) & (F.col("doctor_copay") <= max_copay)
    for f in flags:
        cond = cond & F.col(f)
    return grouped.where(F.coalesce(cond, F.lit(False))).select(*PLAN_KEY, "prem", "doctor_copay")


def contract_stars(ratings: DataFrame) -> DataFrame:
    """The largest readable current star rating of each contract, NULL if it has none."""
    return (ratings.select("contract_id", decimal_value("star_rating_current").alias("stars"))
            .groupBy("contract_id").agg(F.max("stars").alias("stars")))


def star_rated_plans(plans: DataFrame, ratings: DataFrame,
                     county: str = DEFAULT_COUNTY) -> DataFrame:
    """Plan keys of a county with their contract's current star rating, best first."""
    stars = contract_stars(ratings)
    keys = filter_county(plans, county).select(*PLAN_KEY, "contract_id").distinct()
    out = keys.join(stars, "contract_id", "left").select(*PLAN_KEY, "contract_id", "stars")
    return top_k(out, ["stars", "org_name", "plan_name", "contract_id"], None,
                 descending=["stars"])


DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def decimal_value(column: str):
    """The value of a string that reads as a decimal number, else NULL."""
    c = F.col(column)
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.translate(c, "+-0123456789.", "") == ""),
                  c.try_cast("double"))


def plan_value_ranking(plans: DataFrame, services: DataFrame, ratings: DataFrame,
                       county: str = DEFAULT_COUNTY) -> DataFrame:
    """Plan keys of a county ranked by value: premium, doctor copay and stars together.

    Each plan key gets its largest premium and doctor copay (as in the other
    reports) and the best current star rating of its contracts.  Within the
    county each measure is turned into a percentile (0 = best: lowest premium,
    lowest copay, most stars; a missing value counts as worst), and
    ``value_score`` is their mean.  ``value_rank`` orders plan keys by that
    score, ties by name.  Only one county's plan keys meet in the window, so
    the ranking never gathers more than one county in a task.
    """
    services = services.where(F.col("category_code").isin(CATEGORY_PREMIUM, CATEGORY_DOCTOR))
    is_prem = (F.col("category_code") == CATEGORY_PREMIUM) & contains_any("benefit", PREMIUM_PHRASES)
    per_key = with_copay(with_premium(services)).groupBy(*join_keys(False)).agg(
        F.max(F.when(is_prem, F.col("prem"))).alias("prem"),
        F.max(F.when(F.col("category_code") == CATEGORY_DOCTOR, F.col("copay")))
        .alias("doctor_copay"))
    stars = contract_stars(ratings)
    keyed = (filter_county(plans, county).join(per_key, join_keys(False), "left").join(stars, "contract_id", "left")
             .groupBy(*PLAN_KEY).agg(F.max("prem").alias("prem"),
                                     F.max("doctor_copay").alias("doctor_copay"),
                                     F.max("stars").alias("stars")))
    by_county = Window.partitionBy("county_fips")

    def percentile(column, best_low: bool):
        order = F.col(column).asc_nulls_last() if best_low else F.col(column).desc_nulls_last()
        return F.percent_rank().over(by_county.orderBy(order))

    scored = keyed.withColumn(
        "value_score",
        (percentile("prem", True) + percentile("doctor_copay", True)
         + percentile("stars", False)) / 3)
    ranked = scored.withColumn("value_rank", F.row_number().over(by_county.orderBy(
        F.col("value_score").asc(), F.col("org_name").asc_nulls_last(),
        F.col("plan_name").asc_nulls_last())))
    return ranked.select(*PLAN_KEY, "prem", "doctor_copay", "stars", "value_score", "value_rank")


COVERAGE_CATEGORIES = {"ambulance": CATEGORY_AMBULANCE, "diabetes": CATEGORY_DIABETES,
                       "mental": CATEGORY_MENTAL, "doctor": CATEGORY_DOCTOR}


def county_benefit_coverage(plans: DataFrame, services: DataFrame,
                            categories: dict[str, str] = COVERAGE_CATEGORIES) -> DataFrame:
    """Per county, the share of plan keys that cover each key benefit category.

    A plan key covers a category when one of its plan rows pairs (on contract
    and plan) with a benefit sentence of that category code.  Coverage flags
    are computed once per join key with a map-side combined aggregation, then
    carried to plan keys; every plan key of the county counts, covered or not.
    """
    flags = services.groupBy(*join_keys(False)).agg(*[
        F.max(F.coalesce(F.col("category_code") == code, F.lit(False))).alias(name)
        for name, code in categories.items()]).hint("rebalance")
    keyed = (plans.join(flags, join_keys(False), "left")
             .groupBy(*PLAN_KEY).agg(*[
                 F.max(F.coalesce(F.col(name), F.lit(False))).alias(name) for name in categories]))
    return keyed.groupBy("county_fips").agg(
        F.count("*").alias("plan_keys"),
        *[F.avg(F.col(name).cast("double")).alias(f"share_{name}") for name in categories])


def premium_outliers_by_county(plans: DataFrame, services: DataFrame,
                               threshold: float = 3.5) -> DataFrame:
    """Plan keys whose premium lies far above their county's typical premium.

    Robust z-score of each plan key's premium against its county: the
    distance from the county median in units of the median absolute
    deviation (MAD), scaled by 1.4826 so it matches a standard deviation for
    normal data.  Keys with a score above ``threshold`` (3.5 by default) are
    returned; a county whose MAD is 0 flags nothing.  Both medians are exact and
    computed by grouping, which keeps one count for each distinct premium, and
    are joined back, so no task holds all plan keys of a county.
    """
    prem = plan_key_premiums(plans, services).where(F.col("prem").isNotNull())
    medians = prem.groupBy("county_fips").agg(F.median("prem").alias("county_median"))
    centred = (prem.join(medians.hint("rebalance"), "county_fips")
               .withColumn("dev", F.abs(F.col("prem") - F.col("county_median"))))
    mads = centred.groupBy("county_fips").agg(F.median("dev").alias("mad"))
    spread = centred.join(mads.hint("rebalance"), "county_fips")
    scored = (spread.where(F.col("mad") > 0)
              .withColumn("robust_z", (F.col("prem") - F.col("county_median"))
                          / (F.lit(1.4826) * F.col("mad"))))
    return (scored.where(F.col("robust_z") > threshold)
            .select(*PLAN_KEY, "prem", "county_median", "mad", "robust_z"))
