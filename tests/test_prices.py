"""Price extraction from benefit sentences, through the DataFrame API and SQL."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from planlens.functions import prices

# (benefit, premium, copay, coinsurance); None marks an unreadable value.
VECTORS = [
    (None, 0.0, 0.0, 0.0),
    ("", 0.0, 0.0, 0.0),
    ("No.", 0.0, 0.0, 0.0),
    ("<b>You pay nothing</b>", 0.0, 0.0, 0.0),
    ("<b>$29.50</b> per month", 29.5, 29.5, 0.0),
    ("<b>$120</b> per YEAR", 10.0, 120.0, 0.0),
    ("Each year: <b>$120</b>", 120.0, 120.0, 0.0),
    ("<b>$30</b> per month plus your Part B premium", 134.9, 30.0, 0.0),
    ("Part B plus <b>$30</b> per month", 30.0, 30.0, 0.0),
    ("<b>$120</b> per year plus Part B", 224.9, 120.0, 0.0),
    ("<b>$120</b> plus Part B, per year", 114.9, 120.0, 0.0),
    ("<b>$120</b> plus part b, per year", 224.9, 120.0, 0.0),
    ("<b>$20</b> per month and <b>$5</b> extra", 40.0, 20.0, 0.0),
    ("<b>$60</b> plus Part B and <b>$5</b> per year", 114.9, 60.0, 0.0),
    ("<b>$10-40</b> copay", 0.0, 0.0, 0.0),
    ("<b>$10 copay</b>", 0.0, 0.0, 0.0),
    ("<b>$10-40</b> plus Part B", 104.9, 0.0, 0.0),
    ("<b>$10-40</b> or <b>$5</b>", None, 0.0, 0.0),
    ("<b>$1,200</b> per year", None, None, 0.0),
    ("<b>$15", None, None, 0.0),
    ("<b>$</b>", None, None, 0.0),
    ("<B>$15</B>", None, None, 0.0),
    ("<b>Note</b> <b>$15</b> per month", 30.0, 15.0, 0.0),
    ("<b>%20</b> of the cost", 0.0, 0.0, 20.0),
    ("<b>20%</b> of the cost", 0.0, 0.0, 0.0),
    ("<b>%10-20</b>", 0.0, 0.0, 0.0),
    ("<b>%x</b>", 0.0, 0.0, None),
    # Made-up edge cases: a line break after the number, and other number forms.
    ("<b>$12\n</b>", None, None, 0.0),
    ("<b>$12.</b> per month", 12.0, 12.0, 0.0),
    ("<b>$.5</b>", 0.5, 0.5, 0.0),
    ("<b>$1e2</b>", None, None, 0.0),
]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-9)


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(i, v[0]) for i, v in enumerate(VECTORS)],
                                 "i int, benefit string")


def test_vectors_through_columns(vectors):
    df = prices.with_coinsurance(prices.with_copay(prices.with_premium(vectors)))
    got = {r["i"]: r for r in df.collect()}
    for i, (text, prem, copay, coins) in enumerate(VECTORS):
        row = got[i]
        assert _same(row["prem"], prem), (text, row["prem"], prem)
        assert _same(row["copay"], copay), (text, row["copay"], copay)
        assert _same(row["coinsurance"], coins), (text, row["coinsurance"], coins)


def test_vectors_through_sql_functions(spark, vectors):
    prices.register_sql_functions(spark)
    vectors.createOrReplaceTempView("price_vectors")
    got = {r["i"]: r for r in spark.sql(
        "SELECT i, premcalc(benefit) AS prem, copaycalc(benefit) AS copay, "
        "coinscalc(benefit) AS coinsurance FROM price_vectors").collect()}
    for i, (text, prem, copay, coins) in enumerate(VECTORS):
        assert _same(got[i]["prem"], prem), text
        assert _same(got[i]["copay"], copay), text
        assert _same(got[i]["coinsurance"], coins), text


def test_sql_functions_in_where_and_aggregates(spark, vectors):
    prices.register_sql_functions(spark)
    vectors.createOrReplaceTempView("price_vectors")
    row = spark.sql("SELECT max(copaycalc(benefit)) AS m, count(*) AS n FROM price_vectors "
                    "WHERE copaycalc(benefit) > 0").first()
    assert row["m"] == 120.0
    assert row["n"] == sum(1 for v in VECTORS if v[2] is not None and v[2] > 0)


def test_trailing_percent_form(spark):
    rows = [("<b>20%</b> of the cost", 20.0), ("<b>%30</b> and <b>20%</b>", 30.0),
            ("<b>x 20%</b>", 0.0), ("no bold", 0.0), (None, 0.0), ("<B>%5</B>", None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "i int, benefit string")
    got = {r["i"]: r["coinsurance"] for r in
           prices.with_coinsurance(df, trailing_percent=True).collect()}
    for i, (_, want) in enumerate(rows):
        assert _same(got[i], want), rows[i]


bold = st.sampled_from(["<b>", "</b>", "<B>", "$", "%", "-", " ", "Part B", "part b", "year",
                        "YEAR", "1", "2.5", ".", ",", "\n", "x"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(bold, max_size=12).map("".join), min_size=1, max_size=20))
def test_extraction_never_fails(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "benefit string")
    out = prices.with_coinsurance(prices.with_copay(prices.with_premium(df))).collect()
    assert len(out) == len(texts)


def test_sql_statement_reproduces_the_vectors():
    import duckdb

    from planlens.plans.ranking_sql import BENEFIT_PRICES_SQL

    con = duckdb.connect()
    con.execute("CREATE TABLE raw_benefit (language VARCHAR, contract_year VARCHAR, "
                "contract_id VARCHAR, plan_id VARCHAR, segment_id VARCHAR, "
                "category_description VARCHAR, category_code VARCHAR, benefit VARCHAR)")
    for i, (text, *_rest) in enumerate(VECTORS):
        con.execute("INSERT INTO raw_benefit VALUES ('English', '2015', 'H1', ?, '0', 'c', '1', ?)",
                    [f"{i:03d}", text])
    got = {int(r[1]): r[6:] for r in con.execute(BENEFIT_PRICES_SQL).fetchall()}
    for i, (text, prem, copay, coins) in enumerate(VECTORS):
        assert _same(got[i][0], prem), text
        assert _same(got[i][1], copay), text
        assert _same(got[i][2], coins), text
