"""Benefit designs: identical, similar and clustered plan segments.

A segment's *design* is the set of distinct (category_code, benefit) pairs of
its benefit sentences.  Each element is hashed, and per-segment summaries (set
fingerprints, cost profiles) are built with map-side combinable aggregates, so a
segment with very many sentences costs one partial row per task.  Only the search
for similar designs holds a set in one row, with 16 bytes for each sentence, and
only one row for all segments with the same set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.prices import with_copay, with_premium
from ..operators.joins import contains_any
from ..operators.similar_sets import rare_first_sets, similar_pairs
from ..schemas import CATEGORY_PREMIUM, PREMIUM_PHRASES, SEGMENT_KEY


def design_elements(services: DataFrame) -> DataFrame:
    """Distinct (segment, element) rows.

    An element is the SHA-256 digest of the (category_code, benefit) pair's
    JSON text, NULL being distinct from '': 32 bytes however long the
    sentence, so deduplicating and joining elements shuffles small keys.
    """
    element = F.unhex(F.sha2(F.to_json(F.struct("category_code", "benefit")), 256))
    return services.select(*SEGMENT_KEY, element.alias("element")).distinct()


def design_fingerprints(elements: DataFrame) -> DataFrame:
    """Per segment: element count and two independent 64-bit set hashes.

    XOR of element hashes does not depend on order and merges map-side; with
    the count this is a 129-bit fingerprint of the set, so two different
    designs share one with negligible probability.
    """
    return elements.groupBy(*SEGMENT_KEY).agg(
        F.count("*").alias("n_elements"),
        F.bit_xor(F.xxhash64("element")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "element")).alias("h2"))


def identical_designs(services: DataFrame) -> DataFrame:
    """Segments whose design equals that of at least one other segment.

    ``design_id`` is the smallest 'contract|plan|segment' among segments with
    the same design and ``group_size`` their number.
    """
    prints = design_fingerprints(design_elements(services)).withColumn(
        "seg", F.concat_ws("|", *SEGMENT_KEY))
    sig = ["n_elements", "h1", "h2"]
    groups = (prints.groupBy(*sig)
              .agg(F.min("seg").alias("design_id"), F.count("*").alias("group_size"))
              .where(F.col("group_size") > 1).hint("rebalance"))
    return prints.join(groups, sig).select(*SEGMENT_KEY, "design_id", "group_size")


def wording_elements(services: DataFrame) -> DataFrame:
    """Distinct (segment, element) rows where sentences that differ in numbers alone are the same."""
    wording = F.regexp_replace(F.coalesce("benefit", F.lit("")), "[0-9]+([.,][0-9]+)*", "0")
    return services.select(*SEGMENT_KEY, F.xxhash64("category_code", wording).alias("element")).distinct()


def similar_designs(services: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of plan segments whose benefit wording is nearly the same.

    Sentences count as equal if only their numbers differ.  Segments with the same set of
    sentences are one design, represented by the smallest of them: each other one is paired
    with it alone, at similarity 1.  Between representatives, every pair with a Jaccard
    similarity of at least ``least`` is returned once, the larger segment first.  So two
    segments are similar exactly if their representatives are the same or a pair.

    Returns segment, similar_to (both as 'contract|plan|segment') and similarity.
    """
    elements = wording_elements(services)
    same_set = ["n_elements", "h1", "h2"]
    prints = design_fingerprints(elements).withColumn("segment", F.concat_ws("|", *SEGMENT_KEY))
    first = prints.groupBy(*same_set).agg(F.min("segment").alias("similar_to")).hint("rebalance")
    members = (prints.join(first, same_set).where(F.col("segment") != F.col("similar_to"))
               .select("segment", "similar_to", F.lit(1.0).alias("similarity")))

    own = (elements.withColumn("segment", F.concat_ws("|", *SEGMENT_KEY)).select("segment", "element")
           .join(first.select(F.col("similar_to").alias("segment")), "segment", "left_semi"))
    sets = rare_first_sets(own)
    similar = similar_pairs(sets, sets, least, only=F.col("segment") > F.col("similar_to"))
    return members.unionByName(similar)


COST_CATEGORIES = ["5", "7", "10", "16"]


def cost_profiles(services: DataFrame, categories=COST_CATEGORIES) -> DataFrame:
    """Per segment: premium and largest copay per category, with coverage flags.

    Missing amounts are 0 with a flag column saying whether the segment has a
    sentence in that category at all.
    """
    is_prem = (F.col("category_code") == CATEGORY_PREMIUM) & contains_any("benefit", PREMIUM_PHRASES)
    aggs = [F.max(F.when(is_prem, F.col("prem"))).alias("premium")]
    for c in categories:
        aggs.append(F.max(F.when(F.col("category_code") == c, F.col("copay")))
                    .alias(f"copay_{c}"))
        aggs.append(F.max(F.coalesce((F.col("category_code") == c).cast("int"), F.lit(0))).alias(f"has_{c}"))
    priced = with_copay(with_premium(services.select(*SEGMENT_KEY, "category_code", "benefit")))
    return priced.groupBy(*SEGMENT_KEY).agg(*aggs)


def plan_cost_clusters(services: DataFrame, plans: DataFrame, k: int = 6, seed: int = 7,
                       categories=COST_CATEGORIES) -> DataFrame:
    """Clusters the plan segments on offer by cost profile with k-means (Spark ML).

    Features are log(1 + amount) of the premium and of each category's
    largest copay, plus coverage flags, standardised.  Returns the segment
    key, its cluster and its profile.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    offered = plans.select(*SEGMENT_KEY).distinct().hint("rebalance")
    profiles = cost_profiles(services.join(offered, SEGMENT_KEY, "left_semi"), categories)
    amount_cols = ["premium"] + [f"copay_{c}" for c in categories]
    flag_cols = [f"has_{c}" for c in categories]
    features = profiles.select(
        "*", *[F.log1p(F.coalesce(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in amount_cols])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in amount_cols] + flag_cols,
                        outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(features)
    return model.transform(features).select(*SEGMENT_KEY, "cluster", *amount_cols, *flag_cols)
