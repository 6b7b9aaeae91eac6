"""The cheapest plan for each member, given the care that they use in a year.

Members who live in one county and use the same care have the same answer, and
plans of one county with the same prices cost the same.  So each kind of member is
priced once against each distinct price list of the county, instead of every
member against every plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.prices import with_copay
from ..schemas import JOIN_KEY, PLAN_KEY
from ..session import ensure_checkpoint_dir
from .ranking import premium_sentences


def plan_prices(plans: DataFrame, services: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Every plan key with a readable premium, ``prem``, and its largest copay in each category, ``copay_{category}``."""
    copays = with_copay(services.where(F.col("category_code").isin(list(categories))))
    names = {c: f"copay_{c}" for c in categories}
    rows = premium_sentences(services).select(*JOIN_KEY, F.lit(None).cast("string").alias("category_code"),
                                              "prem", F.lit(None).cast("double").alias("copay"))
    per_plan = (rows.unionByName(copays.select(*JOIN_KEY, "category_code", F.lit(None).cast("double").alias("prem"), "copay"))
                .groupBy(*JOIN_KEY).agg(F.max("prem").alias("prem"), *[
                    F.max(F.when(F.col("category_code") == c, F.col("copay"))).alias(name) for c, name in names.items()])
                .hint("rebalance"))
    return (plans.join(per_plan, JOIN_KEY).groupBy(*PLAN_KEY)
            .agg(*[F.max(c).alias(c) for c in ("prem", *names.values())]).where(F.col("prem").isNotNull()))


def cheapest_plans(members: DataFrame, uses: DataFrame, plans: DataFrame, services: DataFrame,
                   categories: Sequence[str]) -> DataFrame:
    """For every member the plan key of their county that costs least over a year.

    ``members`` has a ``member_id`` and ``county_fips``, ``uses`` one row for each use of care, with the member and the
    ``category_code``.  A year costs twelve premiums and the copay of every use, rounded to cents.  Plan keys that lack
    the copay of a category that the member uses don't qualify.  Ties go to the smallest organisation and
    plan name, NULL last.  ``plans`` counts the qualifying plan keys; without any it is 0 and the plan is NULL.

    The distinct price lists go to the checkpoint folder when this is called.
    """
    used, prices = [f"uses_{c}" for c in categories], [f"copay_{c}" for c in categories]
    counts = uses.groupBy("member_id").agg(*[
        F.count(F.when(F.col("category_code") == c, 1)).alias(name) for c, name in zip(categories, used)])
    profile = ["county_fips", *used]
    needs = members.join(counts, "member_id", "left").select(
        "member_id", "county_fips", *[F.coalesce(c, F.lit(0)).alias(c) for c in used])
    named = F.struct(F.col("org_name").isNull().alias("unnamed"), "org_name", "plan_name")
    ensure_checkpoint_dir(plans.sparkSession)
    # Stored, as both steps below read them.
    price_lists = (plan_prices(plans, services, categories).groupBy("county_fips", "prem", *prices)
                   .agg(F.count("*").alias("plan_keys"), F.min(named).alias("plan")).checkpoint().hint("rebalance"))
    cost = 12 * F.col("prem")
    for n, price in zip(used, prices):
        cost = cost + F.when(F.col(n) > 0, F.col(n) * F.col(price)).otherwise(0.0)
    cost = F.round(cost, 2)
    # Numbers alone are summed up by hashing.  A minimum of names needs sorted rows, so it is left to the lists that cost least.
    least = (needs.select(*profile).distinct().hint("rebalance").join(price_lists, "county_fips")
             .withColumn("cost", cost).where(F.col("cost").isNotNull())
             .groupBy(*profile).agg(F.sum("plan_keys").alias("plans"), F.min("cost").alias("yearly_cost")))
    offers = (least.hint("rebalance").join(price_lists, "county_fips").where(cost == F.col("yearly_cost"))
              .groupBy(*profile, "plans", "yearly_cost").agg(F.min("plan").alias("plan")).hint("rebalance"))
    return needs.join(offers, profile, "left").select(
        "member_id", "county_fips", "plan.org_name", "plan.plan_name", "yearly_cost",
        F.coalesce("plans", F.lit(0)).cast("long").alias("plans"))
