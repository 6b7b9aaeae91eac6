"""Skylines: the points of each group that no other point beats.

A point beats another of its group if none of its measures is higher and at
least one is lower.  Being beaten is transitive, so a point that loses within
any part of its group can be dropped at once.  Groups are therefore dealt into
parts of bounded size; what is left of each part is then compared with what is
left of every other part.  No task ever holds more than two parts, however
large a group is, and everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points compared with each other in one go; the work grows with its square.
PART_POINTS = 200


def _dealt(points: DataFrame, group: Sequence[str], measures: Sequence[str],
           part_points: int) -> DataFrame:
    """Adds ``__parts``, the number of parts of the point's group, and ``__part``, its own."""
    parts = points.groupBy(*group).agg(
        F.ceil(F.count("*") / part_points).alias("__parts")).hint("rebalance")
    return (points.join(parts, list(group))
            .withColumn("__part", F.pmod(F.xxhash64(*measures), F.col("__parts"))))


def _unbeaten(points: Column, rivals: Column, measures: Sequence[str]) -> Column:
    """The points of an array that no rival beats; equal points don't beat each other."""
    def beats(p: Column, q: Column) -> Column:
        no_worse, better = F.lit(True), F.lit(False)
        for m in measures:
            no_worse, better = no_worse & (p[m] <= q[m]), better | (p[m] < q[m])
        return no_worse & better

    return F.filter(points, lambda q: ~F.exists(rivals, lambda p: beats(p, q)))


def skyline(df: DataFrame, group: Sequence[str], measures: Sequence[str],
            part_points: int = PART_POINTS) -> DataFrame:
    """The distinct points (group and measures) of ``df`` that no point of their group beats.

    Lower measures are better.  Neither the group columns nor the measures may be
    NULL; callers turn a missing value into the worst one.
    """
    group, measures = list(group), list(measures)
    point = F.struct(*measures)
    # Points that differ in the last measure alone: the lowest beats the others.
    points = df.groupBy(*group, *measures[:-1]).agg(F.min(measures[-1]).alias(measures[-1]))
    within = (_dealt(points, group, measures, part_points)
              .groupBy(*group, "__part").agg(F.collect_list(point).alias("__points")))
    left = (within.select(*group, F.explode(_unbeaten(F.col("__points"), F.col("__points"), measures)).alias("__point"))
            .select(*group, *[F.col(f"__point.{m}").alias(m) for m in measures]))
    # Each point stands for election against every part, and judges the points of every part.
    own, others = F.col("__part"), F.sequence(F.lit(0).cast("long"), F.col("__parts") - 1)
    roles = F.flatten(F.transform(others, lambda other: F.array(
        F.struct(own.alias("of"), other.alias("by"), F.lit(True).alias("stands")),
        F.struct(other.alias("of"), own.alias("by"), F.lit(False).alias("stands")))))
    met = (_dealt(left, group, measures, part_points)
           .select(*group, *measures, "__parts", F.explode(roles).alias("role"))
           .groupBy(*group, "role.of", "role.by").agg(
               F.first("__parts").alias("__parts"),
               F.collect_list(F.when(F.col("role.stands"), point)).alias("__points"),
               F.collect_list(F.when(~F.col("role.stands"), point)).alias("__rivals")))
    passed = met.select(*group, "__parts", F.explode(
        _unbeaten(F.col("__points"), F.col("__rivals"), measures)).alias("__point"))
    return (passed.groupBy(*group, *[F.col(f"__point.{m}").alias(m) for m in measures])
            .agg(F.count("*").alias("__passed"), F.first("__parts").alias("__parts"))
            .where("__passed = __parts").select(*group, *measures))
