"""Market reports: who offers what where, and data-quality counts of the feeds.

All are grouped aggregations.  Distinct counts run as Spark's two-level
aggregation (map-side partial distinct, then count), so a hot county or a
national contract adds rows to a few partial groups rather than holding a
whole group in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.ranking import decimal_value
from ..schemas import SEGMENT_KEY


def _segment() -> list:
    return [F.col(c) for c in SEGMENT_KEY]


def county_plan_counts(plans: DataFrame, county_names: DataFrame) -> DataFrame:
    """Distinct plan segments and organisations per county, with the county name.

    The name is the smallest of the county's names in code-point order.
    """
    counts = plans.groupBy("county_fips").agg(
        F.countDistinct(*_segment()).alias("plans"),
        F.countDistinct("org_name").alias("orgs"))
    names = county_names.groupBy("county_fips").agg(F.min("county_name").alias("county_name"))
    return (counts.join(names, "county_fips", "left")
            .select("county_fips", "county_name", "plans", "orgs"))


def org_market_footprint(plans: DataFrame) -> DataFrame:
    """Counties, contracts, plan segments and rows of every organisation."""
    return plans.groupBy("org_name").agg(
        F.countDistinct("county_fips").alias("counties"),
        F.countDistinct("contract_id").alias("contracts"),
        F.countDistinct(*_segment()).alias("plans"),
        F.count("*").alias("rows"))


def county_competition_index(plans: DataFrame) -> DataFrame:
    """Herfindahl index of organisations' shares of plan segments per county.

    An organisation's count is its distinct plan segments in the county; the
    county total is the sum of those counts, so shares add up to 1 and the
    index lies in (0, 1].  ``top_org`` has the largest count, ties going to
    the smallest name, with a NULL name last.
    """
    per_org = (plans.select("county_fips", "org_name", *SEGMENT_KEY).distinct()
               .groupBy("county_fips", "org_name").agg(F.count("*").alias("n")))
    per_county = per_org.groupBy("county_fips").agg(
        F.sum("n").alias("plans"),
        F.count("*").alias("orgs"),
        F.sum(F.col("n") * F.col("n")).alias("sum_sq"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("org_name").isNull().alias("null_org"),
                       F.col("org_name").alias("org"))).alias("best"))
    return per_county.select(
        "county_fips", F.col("plans").cast("long").alias("plans"), "orgs",
        (F.col("sum_sq") / (F.col("plans") * F.col("plans"))).cast("double").alias("hhi"),
        F.col("best.org").alias("top_org"))


def plan_type_mix(plans: DataFrame) -> DataFrame:
    """Distinct plan segments per county and plan type."""
    return plans.groupBy("county_fips", "plan_type").agg(
        F.countDistinct(*_segment()).alias("plans"))


def special_needs_plans(valid_plan_rows: DataFrame) -> DataFrame:
    """Distinct special-needs plan segments per county with their description."""
    return (valid_plan_rows.where(F.col("snp_id") == "1")
            .select(F.col("county_fips_code").alias("county_fips"), "contract_id", "plan_id",
                    "segment_id", "plan_name", "snp_desc")
            .distinct())


def plans_by_state(plans: DataFrame, geography_rows: DataFrame) -> DataFrame:
    """Plan rows with every state code under which their county is listed."""
    states = geography_rows.select("state_code", F.col("fips_code").alias("county_fips")).distinct()
    return plans.join(states, "county_fips", "inner")


def state_plan_summary(plans: DataFrame, geography_rows: DataFrame) -> DataFrame:
    """Counties served, plan segments and organisations per state.

    ``geography_rows`` are geography rows that passed the county rules; a
    county listed under several states counts in each.
    """
    return plans_by_state(plans, geography_rows).groupBy("state_code").agg(
        F.countDistinct("county_fips").alias("counties"),
        F.countDistinct(*_segment()).alias("plans"),
        F.countDistinct("org_name").alias("orgs"))


def approx_plans_per_state(plans: DataFrame, geography_rows: DataFrame,
                           rsd: float = 0.005) -> DataFrame:
    """Estimated distinct plan segments per state (HyperLogLog++ sketches)."""
    seg = F.to_json(F.struct(*_segment()))
    return plans_by_state(plans, geography_rows).groupBy("state_code").agg(
        F.approx_count_distinct(seg, rsd).alias("plans"))


def county_name_lookup(county_names: DataFrame) -> DataFrame:
    """One display name per county: its most frequent name, ties to the smallest."""
    per_name = county_names.groupBy("county_fips", "county_name").agg(F.count("*").alias("n"))
    return per_name.groupBy("county_fips").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("county_name").alias("name")))
        .alias("best"),
        F.sum("n").cast("long").alias("zips")).select(
        "county_fips", F.col("best.name").alias("county_name"), "zips")


def counties_without_plans(county_names: DataFrame, plans: DataFrame) -> DataFrame:
    """Counties of the geography feed where no curated plan is offered."""
    counties = county_names.groupBy("county_fips").agg(F.min("county_name").alias("county_name"))
    return counties.join(plans.select("county_fips").distinct(), "county_fips", "left_anti")


def orphan_benefit_rows(services: DataFrame, plans: DataFrame) -> DataFrame:
    """Benefit rows whose contract and plan match no plan row (NULL never matches)."""
    offered = plans.select("contract_id", "plan_id").distinct().hint("rebalance")
    return services.join(offered, ["contract_id", "plan_id"], "left_anti")


def plans_missing_category(plans: DataFrame, services: DataFrame, category: str = "5") -> DataFrame:
    """Plan segments with no benefit sentence of ``category``, with their county count."""
    covered = services.where(F.col("category_code") == category).select(*SEGMENT_KEY).distinct()
    segments = plans.groupBy(*SEGMENT_KEY).agg(F.countDistinct("county_fips").alias("counties"))
    return segments.join(covered, SEGMENT_KEY, "left_anti")


def duplicate_row_report(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows, repeated rows and most copies of one row, per feed.

    Rows are compared on all their columns (NULLs equal, nested values by
    content).  Each row is reduced to the SHA-256 digest of its JSON text, so
    the shuffle carries 32-byte keys with counts rather than whole wide rows,
    and the hottest repeated row collapses map-side before the shuffle.
    """
    frames = []
    for name, df in feeds.items():
        digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256))
        copies = df.select(digest.alias("row")).groupBy("row").agg(F.count("*").alias("n"))
        frames.append(copies.agg(
            F.sum("n").cast("long").alias("rows"),
            F.count("*").alias("distinct_rows"),
            F.max("n").alias("most_copies"))
            .select(F.lit(name).alias("feed"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "most_copies"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("feed", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      "distinct_rows", F.coalesce("repeated_rows", F.lit(0)).cast("long")
                      .alias("repeated_rows"),
                      F.coalesce("most_copies", F.lit(0)).cast("long").alias("most_copies"))


def star_rating_changes(ratings: DataFrame) -> DataFrame:
    """Contracts whose current star rating differs from the previous one."""
    per_contract = ratings.groupBy("contract_id").agg(
        F.max(decimal_value("star_rating_current")).alias("current"),
        F.max(decimal_value("star_rating_previous")).alias("previous"))
    return (per_contract.where(F.col("current") != F.col("previous"))
            .withColumn("change", F.col("current") - F.col("previous")))


def join_key_skew(plans: DataFrame, services: DataFrame, k: int | None = 20) -> DataFrame:
    """The (contract, plan) keys that produce the most plan/benefit pairs.

    Counts rows per key on each side (map-side combined), joins the two small
    count tables and ranks keys by ``pairs = plan_rows * benefit_rows``, the
    number of rows the key contributes to the full pairing.  ``share`` is the
    key's part of all pairs, so a hot national contract shows up before the
    pairing is run.
    """
    keys = ["contract_id", "plan_id"]
    left = plans.groupBy(*keys).agg(F.count("*").alias("plan_rows"))
    right = services.groupBy(*keys).agg(F.count("*").alias("benefit_rows"))
    pairs = (left.join(right, keys)
             .withColumn("pairs", F.col("plan_rows") * F.col("benefit_rows")))
    total = pairs.agg(F.sum("pairs")).first()[0] or 0
    ranked = pairs.orderBy(F.col("pairs").desc(), F.col("contract_id").asc(),
                           F.col("plan_id").asc())
    if k is not None:
        ranked = ranked.limit(k)
    share = F.col("pairs") / F.lit(total) if total else F.lit(None).cast("double")
    return ranked.select(*keys, "plan_rows", "benefit_rows", "pairs", share.alias("share"))
