"""Cleaning rules and the quarantine report on small made-up rows."""

import json

from planlens.operators import cleaning
from planlens.schemas import RAW_BENEFIT_COLUMNS, RAW_GEOGRAPHY_COLUMNS, RAW_PLAN_COLUMNS


# All rows below are made up for the test, including the deliberately broken ones.
def plan_row(**values):
    base = {c: None for c in RAW_PLAN_COLUMNS}
    base.update(contract_id="H1", plan_id="001", segment_id="0", org_name="Org",
                plan_name="Gold", plan_type="HMO", county_fips_code="01001")
    base.update(values)
    return tuple(base[c] for c in RAW_PLAN_COLUMNS)


def frame(spark, rows, columns):
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))


def test_plan_rules(spark):
    rows = [
        plan_row(),
        plan_row(),                                  # a repeated row stays repeated
        plan_row(contract_id="contract_id"),         # header by value
        plan_row(contract_id="Contract_ID"),         # other spelling is kept
        plan_row(contract_id=""), plan_row(contract_id=None),
        plan_row(plan_id=""), plan_row(segment_id=None), plan_row(plan_name=""),
        plan_row(county_fips_code=""),
        plan_row(contract_id=" "),                   # one space is a value
        plan_row(org_name="", plan_type=""),          # optional fields may be empty
        plan_row(county_fips_code="1001"),           # lost its leading zero: kept as is
    ]
    got = cleaning.clean_plans(frame(spark, rows, RAW_PLAN_COLUMNS)).collect()
    assert len(got) == 6
    assert sorted(r["contract_id"] for r in got) == [" ", "Contract_ID", "H1", "H1", "H1", "H1"]
    assert {r["county_fips"] for r in got} == {"01001", "1001"}


def test_benefit_rules(spark):
    def row(**v):
        base = dict(language="English", contract_year="2015", contract_id="H1", plan_id="001",
                    segment_id="0", category_description="Doctor", category_code="10",
                    benefit="<b>$5</b> copay")
        base.update(v)
        return tuple(base[c] for c in RAW_BENEFIT_COLUMNS)

    rows = [row(), row(language="english"), row(language="English "), row(language="Spanish"),
            row(contract_id="Contract_ID"), row(plan_id=""), row(segment_id=None),
            row(benefit=None), row(category_code=None)]
    got = cleaning.clean_services(frame(spark, rows, RAW_BENEFIT_COLUMNS)).collect()
    assert len(got) == 3
    assert got[0].asDict().keys() == {"contract_id", "plan_id", "segment_id", "category",
                                      "category_code", "benefit"}


def test_county_names_keep_zip_repeats(spark):
    rows = [("01", "S", "Alpha", "01001", z) for z in ("1", "2", "3")]
    rows += [("StateCode", "StateName", "CountyName", "FIPSCode", "zip"),
             ("01", "S", "", "01002", "4"), ("01", "S", "Beta", None, "5"),
             (None, None, "Gamma", "01003", "6")]
    got = cleaning.clean_county_names(frame(spark, rows, RAW_GEOGRAPHY_COLUMNS)).collect()
    assert sorted(tuple(r) for r in got) == [("01001", "Alpha")] * 3 + [("01003", "Gamma")]


def test_quarantine_names_first_failing_rule(spark):
    rows = [plan_row(), plan_row(contract_id=None, plan_id=""),
            plan_row(contract_id="contract_id"), plan_row(plan_name="", county_fips_code="")]
    raw = frame(spark, rows, RAW_PLAN_COLUMNS)
    bad = cleaning.quarantine(raw, "raw_plan_county").collect()
    assert sorted(r["reason"] for r in bad) == ["empty:contract_id", "empty:plan_name", "header"]
    kept = cleaning.clean_plans(raw).count()
    assert kept + len(bad) == len(rows)
    doc = json.loads([r for r in bad if r["reason"] == "empty:contract_id"][0]["row_json"])
    assert "contract_id" not in doc and doc["plan_id"] == ""
