"""The plan reports and mention counts on a small hand-traced dataset."""

import pytest

from planlens.plans import mentions, ranking
from planlens.schemas import PLAN_COUNTY_COLUMNS, PLAN_SERVICE_COLUMNS, TWEET_SCHEMA
from planlens.sources.feeds import keyword_table

# Made-up plans and benefit sentences for the test.
PLANS = [
    ("H1", "001", "0", "Acme, Inc.", "Gold", "HMO", "97701"),
    ("H1", "002", "0", "Acme, Inc.", "Silver", "HMO", "97701"),
    ("H2", "001", "1", "Birch", "Value", "PPO", "97701"),
    ("H2", "001", "2", "Birch", "Value", "PPO", "25003"),
    ("H3", "001", "0", "Cedar", "Basic", "HMO", "25003"),
    ("H3", "001", "0", "Cedar", "Basic", "HMO", "01001"),
    ("H4", "001", "0", "Dune", "Solo", "HMO", "97701"),
]

SERVICES = [
    ("H1", "001", "0", "Premium", "1", "<b>$30</b> per month plus your Part B premium"),
    ("H1", "002", "0", "Premium", "1", "<b>$120</b> per year"),
    ("H2", "001", "1", "Premium", "1", "<b>$20</b> per month"),
    ("H2", "001", "2", "Premium", "1", "<b>$50</b> per month"),
    ("H9", "001", "0", "Premium", "1", "<b>$1</b> per month"),
    ("H1", "001", "0", "Doctor", "10", "<b>$15</b> copay"),
    ("H1", "002", "0", "Doctor", "10", "<b>$10-40</b> copay"),
    ("H2", "001", "1", "Doctor", "10", "<b>$35</b> copay"),
    ("H1", "001", "0", "Ambulance", "5", "<b>You pay nothing</b>"),
    ("H1", "002", "0", "Ambulance", "5", "<b>$200</b> copay"),
    ("H3", "001", "0", "Ambulance", "5", "<b>20%</b> of the cost"),
    ("H2", "001", "2", "Supplies", "20", "Covers diabetes supplies"),
    ("H3", "001", "0", "Supplies", "20", "Diabetes training"),
    ("H3", "001", "0", "Therapy", "16", "<b>$25</b> copay"),
]


@pytest.fixture(scope="module")
def plans(spark):
    return spark.createDataFrame(PLANS, ", ".join(f"{c} string" for c in PLAN_COUNTY_COLUMNS))


@pytest.fixture(scope="module")
def services(spark):
    return spark.createDataFrame(SERVICES,
                                 ", ".join(f"{c} string" for c in PLAN_SERVICE_COLUMNS))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_lowest_premium(plans, services):
    assert rows(ranking.lowest_premium_plans(plans, services)) == [
        ("97701", "Acme, Inc.", "Silver", 10.0),
        ("97701", "Birch", "Value", 50.0),
        ("97701", "Acme, Inc.", "Gold", 134.9),
    ]


def test_lowest_premium_same_segment(plans, services):
    got = rows(ranking.lowest_premium_plans(plans, services, match_segment=True))
    assert [(r[2], r[3]) for r in got] == [("Silver", 10.0), ("Value", 20.0), ("Gold", 134.9)]


def test_doctor_copay_both_directions(plans, services):
    up = rows(ranking.doctor_copay_plans(plans, services))
    assert [(r[2], r[3]) for r in up] == [("Silver", 0.0), ("Gold", 15.0), ("Value", 35.0)]
    down = rows(ranking.doctor_copay_plans(plans, services, descending=True))
    assert [(r[2], r[3]) for r in down] == [("Value", 35.0), ("Gold", 15.0), ("Silver", 0.0)]


def test_free_ambulance(plans, services):
    assert rows(ranking.free_ambulance_plans(plans, services)) == [
        ("01001", "Cedar", "Basic"), ("25003", "Cedar", "Basic"), ("97701", "Acme, Inc.", "Gold")]
    assert rows(ranking.free_ambulance_plans(plans, services, explicit_only=True)) == [
        ("97701", "Acme, Inc.", "Gold")]


def test_diabetes_and_mental(plans, services):
    assert rows(ranking.diabetes_plans(plans, services)) == [("25003", "Birch", "Value")]
    assert rows(ranking.diabetes_or_mental_plans(plans, services)) == [
        ("25003", "Birch", "Value"), ("25003", "Cedar", "Basic")]


def test_diabetes_within_diabetes_or_mental(plans, services):
    a = set(rows(ranking.diabetes_plans(plans, services, k=None)))
    b = set(rows(ranking.diabetes_or_mental_plans(plans, services, k=None)))
    assert a <= b


def test_top_providers(spark):
    # Made-up posts for the test.
    posts = [
        {"id": 1, "text": "Aetna or WellCare? Aetna."},
        {"id": 2, "text": "Aetna again", "user": {"screen_name": "u2", "followers_count": 3}},
        {"id": 3, "text": "Humana is fine"},
        {"id": 4, "text": "HUMANA", "entities": {"hashtags": [{"text": "CDPHP"}]}},
        {"id": 5, "text": "IlliniCare called"},
        {"id": 6, "retweeted_status": {"text": "Aetna", "retweet_count": 9}},
    ]
    tweets = spark.createDataFrame(posts, TWEET_SCHEMA)
    assert rows(mentions.top_providers(tweets, keyword_table(spark))) == [
        ("Aetna", 2.0), ("HUMANA", 1.0), ("WellCare", 1.0), ("lliniCare", 1.0)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(plans, services, parts):
    p, s = plans.repartition(parts), services.repartition(parts + 1)
    assert rows(ranking.lowest_premium_plans(p, s)) == rows(
        ranking.lowest_premium_plans(plans, services))
    assert rows(ranking.free_ambulance_plans(p, s, k=None)) == rows(
        ranking.free_ambulance_plans(plans, services, k=None))
    assert rows(ranking.cheapest_plans_per_county(p, s)) == rows(
        ranking.cheapest_plans_per_county(plans, services).repartition(1))


def test_heavy_keys_are_salted_without_changing_the_pairs(spark):
    from collections import Counter

    from compare import data_dir

    from planlens import jobs
    from planlens.operators.joins import join_plan_benefits

    root = data_dir("sf0.01")
    plans, services = jobs.curated_plans(spark, root), jobs.curated_services(spark, root)
    plain = Counter(tuple(r) for r in join_plan_benefits(plans, services).collect())
    salted_df = join_plan_benefits(plans, services, pairs_per_task=500)
    salted = Counter(tuple(r) for r in salted_df.collect())
    assert salted == plain
    assert "__salt" in salted_df._jdf.queryExecution().optimizedPlan().toString()
    by_segment = join_plan_benefits(plans, services, match_segment=True, pairs_per_task=200)
    assert Counter(tuple(r) for r in by_segment.collect()) == Counter(
        tuple(r) for r in join_plan_benefits(plans, services, match_segment=True).collect())
