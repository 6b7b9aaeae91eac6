"""The command line runs a job and writes its result."""

import os

from compare import data_dir

from planlens.__main__ import job_names, main


def test_job_list_has_the_reports():
    names = job_names()
    assert "lowest_premium_plans" in names and "curated_plans" not in names


def test_run_a_job_to_parquet(spark, scratch):
    out = os.path.join(scratch, "result")
    main(["lowest_premium_plans", data_dir("sf0.001"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 5
    assert rows[0].asDict().keys() == {"county_fips", "org_name", "plan_name", "prem"}
