"""Pairs of sets with a high Jaccard similarity, found by their rarest elements.

Two similar sets share an element among the rarest of each, so only sets that do
are compared, and the comparison is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rare_first_sets(elements: DataFrame, set_column: str = "segment") -> DataFrame:
    """One row per set with its ``elements`` in an array, those that fewest sets have first.

    ``elements`` has distinct rows of the set and an ``element``.  The rebalance lets adaptive execution
    split the rows of an element that most sets have.
    """
    frequency = elements.groupBy("element").agg(F.count("*").alias("sets")).hint("rebalance")
    return (elements.join(frequency, "element").groupBy(set_column)
            .agg(F.array_sort(F.collect_list(F.struct("sets", "element"))).element.alias("elements")))


def similar_pairs(sets: DataFrame, others: DataFrame, least: float, only: Column | None = None) -> DataFrame:
    """Pairs (``segment`` of ``sets``, ``similar_to`` of ``others``) with a similarity of at least ``least``.

    Both tables have ``segment`` and ``elements``, in one common order.  ``only`` may limit the pairs by a condition on
    the two names.
    """
    size = F.size("elements")
    # A set may lack this many elements of a similar one; a little more never loses a pair.
    missing = F.floor(size * (1 - least) + 1e-6).cast("int")

    def rarest(table: DataFrame) -> DataFrame:
        return table.select("segment", size.alias("size"),
                            F.posexplode(F.slice("elements", F.lit(1), missing + 1)).alias("place", "element"))

    other = rarest(others).select(F.col("segment").alias("similar_to"), F.col("size").alias("other_size"),
                                  F.col("place").alias("other_place"), "element")
    most_shared = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    needed = (F.col("size") + F.col("other_size")) * (least / (1 + least)) - 1e-6
    wanted = most_shared >= needed if only is None else only & (most_shared >= needed)
    pairs = rarest(sets).join(other, "element").where(wanted).select("segment", "similar_to").distinct()
    shared = F.size(F.array_intersect("elements", "other_elements"))
    return (pairs.join(sets, "segment")
            .join(others.select(F.col("segment").alias("similar_to"), F.col("elements").alias("other_elements")), "similar_to")
            .select("segment", "similar_to", (shared / (size + F.size("other_elements") - shared)).alias("similarity"))
            .where(F.col("similarity") >= least))
