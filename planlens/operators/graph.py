"""Iterative graph algorithms as DataFrame jobs.

Both algorithms keep the graph as two DataFrames (nodes, edges) and run one
round per iteration as joins and grouped aggregations, so every round is a
distributed job.  The driver only loops and reads back one scalar per round
(how much changed).  The per-node state (one row per node) is checkpointed
to the session's checkpoint folder after every round.  That cuts the
lineage, so a lost executor recomputes at most one round, and it keeps each
round's plan the same size: a round reads the state twice, so without the cut
the plan would double with every round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

# Edges held by one partition of the PageRank state.
EDGES_PER_PARTITION = 1_000_000


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected groups of nodes linked through shared attributes.

    ``nodes`` has a string column ``node``; ``links`` has ``node`` and ``via``
    (a shared attribute, such as a name).  Two nodes sharing a ``via`` value
    are connected.  Returns ``node`` and ``component``, the smallest node of
    its component.

    Minimum-label propagation over the bipartite node/attribute graph: each
    attribute takes the smallest label of its nodes, each node the smallest
    label of its attributes.  Labels are themselves nodes of the same
    component, so each round also lets a node take its label's label
    (pointer jumping), which shortens long chains of linked nodes
    geometrically instead of one link per round.  Rounds repeat until no
    label changes.  A hot attribute shared by many nodes is reduced by
    map-side partial minimums.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = links.select("node", "via").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        via_label = (edges.join(labels, "node")
                     .groupBy("via").agg(F.min("label").alias("via_label"))
                     .hint("rebalance"))  # so that the edges of a hot attribute can be split
        offered = (edges.join(via_label, "via")
                   .groupBy("node").agg(F.min("via_label").alias("offered")))
        spread = (labels.join(offered, "node", "left")
                  .select("node", F.col("label").alias("old"),
                          F.least("label", F.coalesce("offered", "label")).alias("label")))
        lookup = spread.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        updated = (spread.join(lookup, "label", "left")
                   .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"),
                           "old"))
        updated = (updated.select("node", "label", (F.col("label") < F.col("old")).alias("changed"))
                   .checkpoint())
        changed = updated.where("changed").count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def pagerank(edges: DataFrame, nodes: DataFrame | None = None, damping: float = 0.85,
             tol: float | None = None, max_rounds: int | None = None) -> DataFrame:
    """PageRank scores summing to 1 over all nodes.

    ``edges`` has ``src`` and ``dst`` (deduplicated, self-edges removed by the
    caller); ``nodes`` has ``node`` and defaults to every edge end.  A node
    without out-edges spreads its score evenly over all nodes.

    The error shrinks by ``damping`` in each round, so the number of rounds has a limit
    whatever ``tol`` is.  Rounds stop earlier when the total absolute change of a round is below ``tol``;
    the remaining error is then at most ``tol * damping / (1 - damping)``.  By
    default ``tol`` is chosen from the node count so that every score is
    within 1e-5 of its exact value, relative to the smallest possible score
    ``(1 - damping) / n``.

    The weighted edges are partitioned by source and the scores by node once,
    into parts of about a million edges each.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").checkpoint()
    parts = edges.count() // EDGES_PER_PARTITION + 1
    return _pagerank_rounds(edges, nodes, damping, tol, max_rounds, parts)


def _pagerank_rounds(edges: DataFrame, nodes: DataFrame | None, damping: float,
                     tol: float | None, max_rounds: int | None, parts: int) -> DataFrame:
    if nodes is None:
        nodes = (edges.select(F.col("src").alias("node"))
                 .union(edges.select(F.col("dst").alias("node"))))
    nodes = nodes.select("node").distinct()
    out_degree = edges.groupBy("src").agg(F.count("*").alias("deg"))
    weighted = (edges.join(out_degree, "src")
                .select("src", "dst", (1.0 / F.col("deg")).alias("w"))
                .repartition(parts, "src").checkpoint())
    graph_nodes = (nodes.join(out_degree.withColumnRenamed("src", "node"), "node", "left")
                   .select("node", F.col("deg").isNull().alias("dangling")))
    ranks = graph_nodes.repartition(parts, "node").checkpoint()
    n = ranks.count()
    if n == 0:
        return ranks.select("node", F.lit(0.0).alias("rank_score"))
    finest = 1e-5 * ((1.0 - damping) ** 2) / (damping * n)
    tol = finest if tol is None else tol
    enough = math.ceil(math.log(max(tol, finest) / 2) / math.log(damping))
    max_rounds = enough if max_rounds is None else min(max_rounds, enough)
    ranks = ranks.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    round_no = 0
    while round_no < max_rounds:
        round_no += 1
        incoming = (weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                    .groupBy("dst").agg(F.sum(F.col("w") * F.col("rank")).alias("incoming")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (ranks.join(incoming.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "dangling", "rank",
                       (F.lit(base) + damping * F.coalesce("incoming", F.lit(0.0)))
                       .alias("new_rank")))
        new = new.checkpoint()
        stats = new.agg(F.sum(F.abs(F.col("new_rank") - F.col("rank"))).alias("delta"),
                        F.sum(F.when(F.col("dangling"), F.col("new_rank"))).alias("dm")).first()
        ranks = new.select("node", "dangling", F.col("new_rank").alias("rank"))
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    return ranks.select("node", F.col("rank").alias("rank_score"))
