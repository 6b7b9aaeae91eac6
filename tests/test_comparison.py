"""Plan and insurer comparisons on small tables made up for the tests."""

import random

import pytest

from planlens.operators.skyline import skyline
from planlens.plans import comparison
from planlens.plans.members import cheapest_plans
from planlens.sources.feeds import keyword_table

PLANS = "contract_id string, plan_id string, segment_id string, org_name string, plan_name string, county_fips string"
SERVICES = "contract_id string, plan_id string, segment_id string, category_code string, benefit string"
RATINGS = "contract_id string, star_rating_current string"


def premium(contract, amount, plan="001", segment="0"):
    return (contract, plan, segment, "1", f"<b>${amount}</b> per month")


def copay(contract, amount, code="10", plan="001"):
    return (contract, plan, "0", code, f"<b>${amount}</b> for each visit")


@pytest.mark.parametrize("part_points", [1, 3, 1000])
def test_skyline_matches_all_pairs(spark, part_points):
    rng = random.Random(5)
    rows = {(g, float(rng.randint(0, 9)), float(rng.randint(0, 9)), float(rng.randint(0, 3)))
            for g in ("a", "b") for _ in range(120)} | {("c", 1.0, 1.0, 1.0)}
    # On this line no point beats another, so every part keeps all of its points.
    rows |= {("line", float(k), float(40 - k), 0.0) for k in range(40)}

    def beats(p, q):
        return p != q and p[0] == q[0] and all(x <= y for x, y in zip(p[1:], q[1:]))

    expected = {q for q in rows if not any(beats(p, q) for p in rows)}
    df = spark.createDataFrame(list(rows) * 2, "g string, x double, y double, z double")
    got = [tuple(r) for r in skyline(df, ["g"], ["x", "y", "z"], part_points).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_best_tradeoff_keeps_equal_plans_and_ranks_unrated_last(spark):
    names = {"H1": "cheap", "H2": "same", "H3": "rated", "H4": "beaten", "H5": "unpriced"}
    plans = spark.createDataFrame([(c, "001", "0", None if c == "H2" else "Org", n, "01001") for c, n in names.items()], PLANS)
    services = spark.createDataFrame(
        [premium(c, 10) for c in ("H1", "H2")] + [premium("H3", 20), premium("H4", 20), premium("H5", "1,000")]
        + [copay(c, 5) for c in names], SERVICES)
    ratings = spark.createDataFrame([("H3", "4.5"), ("H4", "4"), ("H1", "too new"), ("H4", "3")], RATINGS)
    got = {r["plan_name"]: (r["prem"], r["doctor_copay"], r["stars"])
           for r in comparison.best_tradeoff_plans(plans, services, ratings).collect()}
    assert got == {"cheap": (10.0, 5.0, None), "same": (10.0, 5.0, None), "rated": (20.0, 5.0, 4.5)}


def test_regional_benchmarks_count_a_plan_once_per_state(spark):
    plans = spark.createDataFrame(
        [(f"H{k}", "001", s, "Org", "P", county) for k in range(4) for s in "01" for county in ("01001", "01003")]
        + [("H0", "001", "0", "Org", "P", "02002")], PLANS)
    services = spark.createDataFrame([copay(f"H{k}", amount) for k, amount in enumerate((0, 10, 20, 50))]
                                     + [copay("H3", 40), copay("H3", "unreadable", "5"), copay("H1", 7, None)], SERVICES)
    geography = spark.createDataFrame([("AL", "01001"), ("AL", "01003"), ("AL", "01003"), ("AK", "02002"), (None, "01001")],
                                      "state_code string, fips_code string")
    got = sorted(tuple(r) for r in comparison.regional_benefit_benchmarks(plans, services, geography).collect())
    assert got == [("AK", "10", 1, 1.0, 0.0, 0.0, 0.0), ("AL", "10", 4, 0.25, 7.5, 15.0, 27.5)]


def test_renewal_changes_keep_plans_without_an_organisation(spark):
    plans = spark.createDataFrame([("H1", "001", "0", None, "P", "01001"), ("H2", "001", "0", "Org", "P", "01001"),
                                   ("H3", "001", "0", "Org", "Q", "01001")], PLANS)
    now = spark.createDataFrame([premium("H1", 12), premium("H2", 30), premium("H3", "1,000")] * 2, SERVICES)
    before = spark.createDataFrame([premium("H1", 10), premium("H2", 30), premium("H3", 5)], SERVICES)
    got = {tuple(r) for r in comparison.renewal_premium_changes(plans, now, before).collect()}
    assert got == {("01001", None, "P", 10.0, 12.0, 2.0), ("01001", "Org", "P", 30.0, 30.0, 0.0)}


def test_scorecard_lists_every_brand_and_ignores_repeated_rows(spark):
    plans = spark.createDataFrame([("H1", "001", "0", "Alpha Beta Inc.", "P", "01001"), ("H2", "001", "0", "Beta", "Q", "01003")], PLANS)
    services = spark.createDataFrame([premium("H1", 10), premium("H2", 20)], SERVICES)
    ratings = spark.createDataFrame([("H1", "4"), ("H2", "too new")], RATINGS)
    # Posts and labels made up for the test.
    tweets = spark.createDataFrame([(1, "I like Alpha"), (2, "Alpha again"), (None, "Alpha"), (3, "beta")], "id long, text string")
    labels = spark.createDataFrame([(1, "negative", "2015-01-01"), (2, "positive", "2015-01-01")],
                                   "tweet_id long, sentiment string, labeled_at string")
    keywords = keyword_table(spark, ["Alpha", "Beta", "Gamma"])
    tables = [plans, services, ratings, tweets, labels]
    once = sorted(tuple(r) for r in comparison.insurer_scorecard(keywords, *tables).collect())
    assert once == [("Alpha", 1, 1, 10.0, 4.0, 2, 0.5), ("Beta", 2, 2, 15.0, 4.0, 0, None), ("Gamma", 0, 0, None, None, 0, None)]
    twice = comparison.insurer_scorecard(keywords, *[t.union(t) for t in tables])
    assert sorted(tuple(r) for r in twice.collect()) == once


def test_published_comparison_is_read_by_county_and_replaced(spark, scratch):
    plans = spark.createDataFrame([("H1", "001", "0", None, "P", "01001"), ("H1", "001", "0", "Org", "P", "1001")], PLANS)
    services = spark.createDataFrame([("H1", "001", "2", None, "covers diabetes and supplemental care")], SERVICES)
    ratings = spark.createDataFrame([], RATINGS)
    names = spark.createDataFrame([("01001", "Autauga")], "county_fips string, county_name string")
    for _ in range(2):
        stored = comparison.publish_comparison(comparison.plan_comparison(plans, services, ratings, names), f"{scratch}/t")
    assert {tuple(r) for r in stored.collect()} == {
        ("01001", None, "P", "Autauga", None, None, None, True, True, None),
        ("1001", "Org", "P", None, None, None, None, True, True, None)}
    plan = stored.where("county_fips = '01001'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(county_fips" in plan


def test_cheapest_plan_depends_on_the_care_used(spark):
    plans = spark.createDataFrame([("H1", "001", "0", "B", "low premium", "01001"), ("H2", "001", "0", "A", "low copay", "01001"),
                                   ("H3", "001", "0", None, "twin", "01001")], PLANS)
    services = spark.createDataFrame([premium("H1", 1), premium("H2", 10), premium("H3", 1), copay("H1", 50), copay("H2", 0)], SERVICES)
    members = spark.createDataFrame([(1, "01001"), (2, "01001"), (3, "01001"), (4, "99999"), (5, None)],
                                    "member_id long, county_fips string")
    uses = spark.createDataFrame([(2, "10")] * 3 + [(3, "5")], "member_id long, category_code string")
    got = {r["member_id"]: tuple(r)[2:] for r in cheapest_plans(members, uses, plans, services, ["5", "10"]).collect()}
    assert got == {1: ("B", "low premium", 12.0, 3), 2: ("A", "low copay", 120.0, 2), 3: (None, None, None, 0),
                   4: (None, None, None, 0), 5: (None, None, None, 0)}


def test_cheapest_plans_compare_costs_without_sorting_all_offers(spark):
    names = [("H1", None), ("H2", "C"), ("H3", "B"), ("H4", "A")]
    plans = spark.createDataFrame([(c, "001", "0", org, f"plan of {c}", "01001") for c, org in names], PLANS)
    # With one visit the first three cost 24 dollars a year, by different prices.
    services = spark.createDataFrame([premium("H1", 1), copay("H1", 12), premium("H2", 2), copay("H2", 0), premium("H3", "1.50"),
                                      copay("H3", 6), premium("H4", 3), copay("H4", 0)], SERVICES)
    members = spark.createDataFrame([(1, "01001")], "member_id long, county_fips string")
    uses = spark.createDataFrame([(1, "10")], "member_id long, category_code string")
    df = cheapest_plans(members, uses, plans, services, ["10"])
    assert [tuple(r) for r in df.collect()] == [(1, "01001", "B", "plan of H3", 24.0, 4)]
    counted = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "sum(plan_keys" in line]
    assert counted and all("HashAggregate" in line and "Object" not in line for line in counted)
