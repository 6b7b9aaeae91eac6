"""Benefits of several years: storage, changes and the crosswalk, on rows made up for the tests."""

import glob

from planlens.plans import curation, years
from planlens.schemas import PLAN_COUNTY_COLUMNS, RAW_BENEFIT_SCHEMA, RAW_PLAN_COLUMNS, RAW_PLAN_SCHEMA

SERVICES = "contract_id string, plan_id string, segment_id string, category_code string, benefit string"


def feed(spark, rows):
    """A raw benefit feed of (year, contract, benefit) rows."""
    return spark.createDataFrame([("English", y, c, "001", "0", "Premium", "1", b) for y, c, b in rows], RAW_BENEFIT_SCHEMA)


def stored(spark, path):
    return sorted((r["contract_year"] or "-", r["contract_id"], r["benefit"]) for r in years.read_benefit_years(spark, path).collect())


def test_loading_a_feed_replaces_only_its_years(spark, scratch):
    path = f"{scratch}/years"
    years.load_benefit_year(feed(spark, [("0015", "H1", "a"), ("0015", "H1", "a"), ("2014", "H1", "old"), (None, "H1", "n")]), path)
    untouched = glob.glob(f"{path}/contract_year=2014/*.parquet")
    again = feed(spark, [("0015", "H2", "b"), ("", "H2", "m")])
    for _ in range(2):
        years.load_benefit_year(again, path)
        assert stored(spark, path) == [("-", "H2", "m"), ("0015", "H2", "b"), ("2014", "H1", "old")]
    assert glob.glob(f"{path}/contract_year=2014/*.parquet") == untouched
    years.load_benefit_year(feed(spark, []), path)
    assert len(stored(spark, path)) == 3
    one = years.read_benefit_years(spark, path).where("contract_year = '0015'")
    assert "PartitionFilters: [isnotnull(contract_year" in one._jdf.queryExecution().executedPlan().toString()


def test_changes_between_years(spark):
    now = [("H1", "8", "kept"), ("H1", None, "added"), ("H2", "1", "new"), ("H3", "1", "same"), ("H3", None, None), ("H5", "", "x")]
    before = [("H1", "8", "kept"), ("H1", "5", "gone"), ("H1", "10", "gone"), ("H3", "1", "same"), ("H3", None, None),
              ("H4", None, "ended"), ("H5", None, "x")]

    def table(rows):
        return spark.createDataFrame([(c, "001", "0", code, text) for c, code, text in rows * 2], SERVICES)

    got = {r["contract_id"]: tuple(r)[3:] for r in years.benefit_changes(table(now), table(before)).collect()}
    assert got == {"H1": ("changed", 1, 2, 1, ["10", "5"]), "H2": ("new", 1, 0, 0, ["1"]), "H4": ("ended", 0, 1, 0, []),
                   "H5": ("changed", 1, 1, 0, [""])}


def test_crosswalk_follows_renumbered_segments(spark):
    def table(segments):
        return spark.createDataFrame([(c, "001", "0", "1", text) for c, texts in segments.items() for text in texts], SERVICES)

    before = table({"H1": "abcd", "H2": "abcdefgh", "H3": "ab", "H4": "xyz", "H6": "xyz"})
    now = table({"H1": "wz", "H8": "abcdefgj", "H7": "abcdefgi", "H9": "axyz"})
    got = {r["contract_id"]: (r["outcome"], r["new_contract_id"], r["similarity"]) for r in years.plan_crosswalk(now, before).collect()}
    assert got == {"H1": ("renewed", "H1", 0.0), "H2": ("renumbered", "H7", 7 / 9), "H3": ("ended", None, None),
                   "H4": ("renumbered", "H9", 0.75), "H6": ("renumbered", "H9", 0.75)}


def test_plan_files_keep_their_text_however_they_are_split(spark, scratch):
    def row(**values):
        named = {"contract_id": "H1", "plan_id": "001", "segment_id": "0", "plan_name": "P", "county_fips_code": "01001"} | values
        return tuple(named.get(c) for c in RAW_PLAN_COLUMNS)

    rows = [row(org_name=' "Quoted", Inc. ', plan_name="back\\slash\\"), row(org_name="", plan_name='"'), row(plan_type="\\\"x"),
            row(county_fips_code="53001"), row(plan_name=" "), row(plan_name="")]
    header = spark.createDataFrame([tuple(RAW_PLAN_COLUMNS)], RAW_PLAN_SCHEMA)
    results = []
    for cut in (2, 4):
        paths = [f"{scratch}/{cut}-{k}" for k in (0, 1)]
        for path, part in zip(paths, (rows[:cut], rows[cut:])):
            (header.union(spark.createDataFrame(part, RAW_PLAN_SCHEMA)).coalesce(1).write
             .option("quoteAll", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).csv(path))
        for _ in range(2):
            kept = curation.curate_plan_files(spark, paths, f"{scratch}/plans")
        assert kept.columns == PLAN_COUNTY_COLUMNS
        results.append(sorted((r["org_name"] or "-", r["plan_name"], r["plan_type"] or "-", r["county_fips"]) for r in kept.collect()))
    assert results[0] == results[1] == sorted([
        (' "Quoted", Inc. ', "back\\slash\\", "-", "01001"), ("-", '"', "-", "01001"), ("-", "P", "\\\"x", "01001"),
        ("-", "P", "-", "53001"), ("-", " ", "-", "01001")])
