"""SQL written against the registered curated tables agrees with the DataFrame reports."""

import pytest
from compare import data_dir, same_rows

from planlens import jobs
from planlens.functions.prices import register_sql_functions
from planlens.plans import curation
from planlens.sources import feeds

KEY_ORDER = "county_fips ASC NULLS LAST, org_name ASC NULLS LAST, plan_name ASC NULLS LAST"
JOIN = ("FROM sqltest.plan_county p JOIN sqltest.plan_service s "
        "ON p.contract_id = s.contract_id AND p.plan_id = s.plan_id")

STATEMENTS = {
    "lowest_premium_plans": f"""
        SELECT county_fips, org_name, plan_name, max(premcalc(benefit)) AS prem {JOIN}
        WHERE category_code = '1' AND (instr(benefit, 'monthly premium') > 0
              OR instr(benefit, 'per month') > 0 OR instr(benefit, 'per year') > 0)
          AND county_fips = '97701'
        GROUP BY county_fips, org_name, plan_name
        ORDER BY prem ASC NULLS LAST, {KEY_ORDER} LIMIT 5""",
    "doctor_copay_plans": f"""
        SELECT county_fips, org_name, plan_name, max(copaycalc(benefit)) AS copay {JOIN}
        WHERE category_code = '10' AND county_fips = '97701'
        GROUP BY county_fips, org_name, plan_name
        ORDER BY copay ASC NULLS LAST, {KEY_ORDER} LIMIT 5""",
    "free_ambulance_plans": f"""
        SELECT county_fips, org_name, plan_name {JOIN}
        WHERE category_code = '5' AND copaycalc(benefit) = 0
        GROUP BY county_fips, org_name, plan_name
        ORDER BY {KEY_ORDER} LIMIT 5""",
    "diabetes_plans": f"""
        SELECT county_fips, org_name, plan_name {JOIN}
        WHERE county_fips = '25003' AND (category_code = '8' OR instr(benefit, 'diabetes') > 0)
        GROUP BY county_fips, org_name, plan_name
        ORDER BY {KEY_ORDER} LIMIT 5""",
    "diabetes_or_mental_plans": f"""
        SELECT county_fips, org_name, plan_name {JOIN}
        WHERE county_fips = '25003' AND (category_code = '8' OR category_code = '16'
              OR instr(benefit, 'diabetes') > 0 OR instr(benefit, 'mental') > 0)
        GROUP BY county_fips, org_name, plan_name
        ORDER BY {KEY_ORDER} LIMIT 5""",
}


@pytest.fixture(scope="module")
def registered(spark):
    import tempfile

    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="planlens-sql-")
    raw = {name: feeds.read_raw_feed(spark, root, name) for name in curation.CLEANERS_FEEDS}
    curation.run_etl(spark, raw, out)
    curation.register_tables(spark, out, database="sqltest")
    register_sql_functions(spark)
    return root


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_sql_matches_dataframe_report(spark, registered, name):
    via_sql = spark.sql(STATEMENTS[name]).collect()
    via_api = getattr(jobs, name)(spark, registered).collect()
    ok, msg = same_rows(via_sql, via_api, ordered=True)
    assert ok, msg
