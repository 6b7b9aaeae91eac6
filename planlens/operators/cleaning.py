"""Cleaning rules that turn the raw feeds into the curated datasets.

All rules are plain filters and projections: no shuffle, and Catalyst pushes
the comparisons into the scan.  "Non-empty" means ``col != ''``, which is also
false for NULL.  Comparisons are exact: nothing is trimmed or case-folded, so
``' '`` counts as a value and a header spelled ``Contract_ID`` in the plan
feed survives.  Header rows are removed by value wherever they occur, and
repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def non_empty(name: str) -> Column:
    return F.col(name) != F.lit("")


def not_header(name: str, value: str) -> Column:
    """False only for the header value itself; NULL is left to the empty rules."""
    return ~F.col(name).eqNullSafe(F.lit(value))


def _all(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


# Each feed's rules, in the order they are checked: (reason, condition that
# keeps the row).  The quarantine report names the first rule a row fails.
def plan_rules() -> list[tuple[str, Column]]:
    return [
        ("header", not_header("contract_id", "contract_id")),
        ("empty:contract_id", non_empty("contract_id")),
        ("empty:plan_id", non_empty("plan_id")),
        ("empty:segment_id", non_empty("segment_id")),
        ("empty:plan_name", non_empty("plan_name")),
        ("empty:county_fips_code", non_empty("county_fips_code")),
    ]


def service_rules() -> list[tuple[str, Column]]:
    return [
        ("language", F.col("language") == F.lit("English")),
        ("header", not_header("contract_id", "Contract_ID")),
        ("empty:contract_id", non_empty("contract_id")),
        ("empty:plan_id", non_empty("plan_id")),
        ("empty:segment_id", non_empty("segment_id")),
    ]


def geography_rules() -> list[tuple[str, Column]]:
    return [
        ("header", not_header("state_code", "StateCode")),
        ("empty:county_name", non_empty("county_name")),
        ("empty:fips_code", non_empty("fips_code")),
    ]


def star_rules() -> list[tuple[str, Column]]:
    return [
        ("language", F.col("lang_dscrptn") == F.lit("English")),
        ("header", not_header("contract_id", "Contract_ID")),
        ("empty:contract_id", non_empty("contract_id")),
    ]


FEED_RULES = {
    "raw_plan_county": plan_rules,
    "raw_benefit": service_rules,
    "raw_geography": geography_rules,
    "raw_star_summary": star_rules,
}


def keep_condition(rules) -> Column:
    """True exactly for rows that pass every rule (NULL counts as failing)."""
    return F.coalesce(_all([cond for _, cond in rules]), F.lit(False))


def valid_plan_rows(raw: DataFrame) -> DataFrame:
    """Raw plan rows that pass the plan rules, all 75 columns kept."""
    return raw.where(keep_condition(plan_rules()))


def clean_plans(raw: DataFrame) -> DataFrame:
    """Curated plan-by-county rows: seven columns, county code as ``county_fips``."""
    return valid_plan_rows(raw).select(
        "contract_id", "plan_id", "segment_id", "org_name", "plan_name", "plan_type",
        F.col("county_fips_code").alias("county_fips"),
    )


def union_plans(*frames: DataFrame) -> DataFrame:
    """Concatenates cleaned plan files (split by county code), repeats kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def clean_services(raw: DataFrame) -> DataFrame:
    """Curated benefit sentences: English rows of plan segments, six columns."""
    return raw.where(keep_condition(service_rules())).select(
        "contract_id", "plan_id", "segment_id",
        F.col("category_description").alias("category"),
        "category_code", "benefit",
    )


def clean_services_with_year(raw: DataFrame) -> DataFrame:
    """Curated benefit sentences with their contract year; an empty year becomes NULL."""
    return raw.where(keep_condition(service_rules())).select(
        F.when(non_empty("contract_year"), F.col("contract_year")).alias("contract_year"),
        "contract_id", "plan_id", "segment_id",
        F.col("category_description").alias("category"),
        "category_code", "benefit",
    )


def clean_county_names(raw: DataFrame) -> DataFrame:
    """County code and name pairs, one per ZIP row (not deduplicated)."""
    return raw.where(keep_condition(geography_rules())).select(
        F.col("fips_code").alias("county_fips"), "county_name",
    )


def valid_geography_rows(raw: DataFrame) -> DataFrame:
    """Raw geography rows that pass the county-name rules, all columns kept."""
    return raw.where(keep_condition(geography_rules()))


def clean_star_ratings(raw: DataFrame) -> DataFrame:
    """English star-rating rows with contract, summary score and two ratings."""
    return raw.where(keep_condition(star_rules())).select(
        "contract_id", "summary_score", "star_rating_current", "star_rating_previous",
    )


def first_failing_rule(rules) -> Column:
    """The reason of the first rule a row fails, NULL if it passes them all."""
    expr = F.lit(None).cast("string")
    for reason, cond in reversed(rules):
        expr = F.when(~F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def quarantine(raw: DataFrame, feed: str) -> DataFrame:
    """Rejected rows of one raw feed: feed, first failing rule, row as JSON.

    The row is serialised with ``to_json`` over all columns, which leaves NULL
    fields out.  This is one pass with no shuffle; kept and rejected rows
    together are exactly the input.
    """
    rules = FEED_RULES[feed]()
    reason = first_failing_rule(rules)
    return (raw.select(reason.alias("reason"),
                       F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row_json"))
            .where(F.col("reason").isNotNull())
            .select(F.lit(feed).alias("feed"), "reason", "row_json"))
