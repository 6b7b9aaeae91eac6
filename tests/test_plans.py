"""Physical plans: filters reach the scan, no Python runs per row, no cross products."""

import random
from pathlib import Path

import pytest
from compare import data_dir

from planlens import jobs
from planlens.operators.joins import join_plan_benefits
from planlens.plans.ranking import plan_key_premiums

JOBS = ["lowest_premium_plans", "doctor_copay_plans", "free_ambulance_plans", "diabetes_plans",
        "diabetes_or_mental_plans", "max_premium_per_plan", "insurer_mention_counts",
        "benefit_premium", "county_plan_counts", "plan_benefit_join"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_county_filter_and_pruning_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = jobs.lowest_premium_plans(spark, data_dir("sf0.01"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.split("\n") if "raw_plan_county" in line]
    assert scans and "EqualTo(county_fips_code,97701)" in scans[0]
    # The 75-column plan feed is read for the six columns the report needs.
    schema = scans[0].split("ReadSchema: ")[1]
    assert schema.count(":string") == 6


def test_keyword_matching_needs_no_join(spark):
    plan = executed_plan(jobs.insurer_mention_counts(spark, data_dir("sf0.01")))
    assert "Join" not in plan
    assert "Generate" in plan


def test_benefit_side_is_reduced_before_the_join(spark):
    df = jobs.lowest_premium_plans(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [contract_id" in plan[join_at:]


@pytest.mark.parametrize("match_segment", [False, True])
def test_copies_of_a_sentence_stay_together(spark, match_segment):
    plans = spark.createDataFrame([("H1", "001", "0", f"{k:05}") for k in range(20)],
                                  "contract_id string, plan_id string, segment_id string, county_fips string")
    services = spark.createDataFrame([("H1", "001", "0", f"sentence {k}") for k in range(30)],
                                     "contract_id string, plan_id string, segment_id string, benefit string")
    settings = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name in settings:
            spark.conf.set(name, "-1")
        df = join_plan_benefits(plans, services, match_segment)
        plan = executed_plan(df)
        rows = [r["benefit"] for r in df.collect()]
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # The few keys that are spread over tasks are broadcast, so neither side is shuffled for them.
    assert "SortMergeJoin" in plan and plan.count("BroadcastHashJoin") == 2
    assert len(rows) == 600
    assert sum(a != b for a, b in zip(rows, rows[1:])) == 29


@pytest.mark.parametrize("match_segment", [False, True])
def test_files_hold_a_sentence_once(spark, scratch, match_segment):
    pick = random.Random(3)
    keys = [(f"H{k}", "001", "0") for k in range(100)]
    plans = spark.createDataFrame([(*key, f"{c:05}") for key in keys for c in range(50)],
                                  "contract_id string, plan_id string, segment_id string, county_fips string")
    sentences = [(*key, "".join(pick.choices("abcdefghijklmnop", k=8000))) for key in keys for _ in range(4)]
    services = spark.createDataFrame(sentences, "contract_id string, plan_id string, segment_id string, benefit string")
    out = f"{scratch}/pairs"
    join_plan_benefits(plans, services, match_segment).write.parquet(out)
    assert spark.read.parquet(out).count() == 20_000
    assert sum(f.stat().st_size for f in Path(out).glob("*.parquet")) < 1.5 * 8000 * len(sentences)


def test_hot_keys_can_be_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        root = data_dir("sf0.1")
        # Spark splits a partition between the tasks that wrote it, so there must be several.
        df = plan_key_premiums(jobs.curated_plans(spark, root).repartition(16), jobs.curated_services(spark, root))
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
