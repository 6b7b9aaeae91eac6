"""Benefits of several contract years: one stored table, and what changed from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_services_with_year
from ..operators.similar_sets import rare_first_sets, similar_pairs
from ..schemas import BENEFIT_YEAR_COLUMNS, SEGMENT_KEY, string_schema
from ..sources.sinks import read_partitions, replace_partitions
from .designs import design_elements, design_fingerprints


def load_benefit_year(raw: DataFrame, path: str) -> None:
    """Cleans a benefit feed and stores it in the table at ``path``, replacing the years that it contains.

    Every contract year found among the feed's kept rows is replaced as a whole; all others stay untouched, so
    loading a feed twice changes nothing.  A missing or empty year is a year like any other.
    """
    replace_partitions(clean_services_with_year(raw), path, "contract_year")


def read_benefit_years(spark: SparkSession, path: str) -> DataFrame:
    """All stored years; a filter on ``contract_year`` reads the files of those years alone."""
    return read_partitions(spark, path, string_schema(BENEFIT_YEAR_COLUMNS))


def yearly_sentences(services: DataFrame, prior_services: DataFrame) -> DataFrame:
    """The distinct sentences of each plan segment in either year, and the years that have them.

    A sentence is a category code and a text, of which only the digest travels.  Both may be NULL, which
    is a value of its own.
    """
    def of_year(df: DataFrame, now: bool) -> DataFrame:
        return df.select(*SEGMENT_KEY, "category_code", F.unhex(F.sha2("benefit", 256)).alias("sentence"),
                         F.lit(now).alias("now"), F.lit(not now).alias("before"))

    return (of_year(services, True).unionByName(of_year(prior_services, False))
            .groupBy(*SEGMENT_KEY, "category_code", "sentence")
            .agg(F.max("now").alias("now"), F.max("before").alias("before")))


def benefit_changes(services: DataFrame, prior_services: DataFrame) -> DataFrame:
    """Plan segments whose benefit sentences differ between last and this year.

    ``change`` is 'new' for segments found only this year, 'ended' for those found only last year, and
    'changed' otherwise.  ``added``, ``removed`` and ``kept`` count distinct sentences; ``categories`` lists
    the category codes of the added and removed ones.  Sentences are first counted per category, so a
    segment with very many of them is not gathered in one task.
    """
    def count(condition: str):
        return F.count(F.when(F.expr(condition), 1))

    per_category = yearly_sentences(services, prior_services).groupBy(*SEGMENT_KEY, "category_code").agg(
        count("now AND NOT before").alias("added"), count("before AND NOT now").alias("removed"),
        count("now AND before").alias("kept"))
    differs = F.col("added") + F.col("removed") > 0
    segments = per_category.groupBy(*SEGMENT_KEY).agg(
        *[F.sum(c).alias(c) for c in ("added", "removed", "kept")],
        F.sort_array(F.collect_set(F.when(differs, F.col("category_code")))).alias("categories"))
    change = (F.when(F.col("removed") + F.col("kept") == 0, "new")
              .when(F.col("added") + F.col("kept") == 0, "ended").otherwise("changed"))
    return segments.where(differs).select(*SEGMENT_KEY, change.alias("change"), "added", "removed", "kept", "categories")


def plan_crosswalk(services: DataFrame, prior_services: DataFrame, least: float = 0.5) -> DataFrame:
    """What became of each of last year's plan segments.

    A segment whose ids exist this year is 'renewed'.  Any other is 'renumbered' if a segment of this year
    has nearly the same benefit sentences: the most similar one, with a Jaccard similarity of at least
    ``least``, ties going to the smallest ids.  The rest has 'ended'.  The new ids and the similarity
    are NULL for ended segments.

    Segments with the same set of sentences are searched for once, under the smallest of them, so a
    common design costs one search however many plans have it.
    """
    segment = F.struct(*SEGMENT_KEY)
    now = design_elements(services).withColumns({"now": F.lit(1), "before": F.lit(0)})
    before = design_elements(prior_services).withColumns({"now": F.lit(0), "before": F.lit(1)})
    elements = now.unionByName(before).groupBy(*SEGMENT_KEY, "element").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))
    sizes = elements.groupBy(*SEGMENT_KEY).agg(
        F.sum("now").alias("n_now"), F.sum("before").alias("n_before"), F.sum(F.col("now") * F.col("before")).alias("n_both"))
    renewed = (sizes.where("n_now > 0 AND n_before > 0")
               .select(segment.alias("segment"), F.lit("renewed").alias("outcome"), segment.alias("successor"),
                       (F.col("n_both") / (F.col("n_now") + F.col("n_before") - F.col("n_both"))).alias("similarity")))

    gone = before.join(sizes.where("n_now = 0").select(*SEGMENT_KEY).hint("rebalance"), SEGMENT_KEY, "left_semi")
    gone_designs, now_designs = _designs(gone), _designs(now)
    all_sets = rare_first_sets(
        _elements_of(gone, gone_designs, "before").unionByName(_elements_of(now, now_designs, "now")))
    old_sets, new_sets = (all_sets.where(F.col("segment.year") == year) for year in ("before", "now"))
    order = F.struct(-F.col("similarity"), F.col("similar_to.ids"))
    best = (similar_pairs(old_sets, new_sets, least).groupBy(F.col("segment.ids").alias("design"))
            .agg(F.min_by(F.struct(F.col("similar_to.ids").alias("successor"), "similarity"), order).alias("best")))
    others = (gone_designs.join(best.hint("rebalance"), "design", "left")
              .select("segment", F.when(F.col("best").isNull(), "ended").otherwise("renumbered").alias("outcome"),
                      "best.successor", "best.similarity"))
    return renewed.unionByName(others).select(
        "segment.*", "outcome", *[F.col(f"successor.{c}").alias(f"new_{c}") for c in SEGMENT_KEY], "similarity")


def _designs(elements: DataFrame) -> DataFrame:
    """Each segment and its ``design``, the smallest segment with the same set of sentences."""
    same_set = ["n_elements", "h1", "h2"]
    prints = design_fingerprints(elements).withColumn("segment", F.struct(*SEGMENT_KEY))
    first = prints.groupBy(*same_set).agg(F.min("segment").alias("design")).hint("rebalance")
    return prints.join(first, same_set).select("segment", "design")


def _elements_of(elements: DataFrame, designs: DataFrame, year: str) -> DataFrame:
    """The sentences of each design, named by its year and ids."""
    own = elements.select(F.struct(*SEGMENT_KEY).alias("design"), "element")
    return (own.join(designs.select("design").distinct().hint("rebalance"), "design", "left_semi")
            .select(F.struct(F.lit(year).alias("year"), F.col("design").alias("ids")).alias("segment"), "element"))
