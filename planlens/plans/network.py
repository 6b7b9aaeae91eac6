"""Graph reports: insurer families and influence among posting accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components, pagerank


def insurer_families(valid_plan_rows: DataFrame) -> DataFrame:
    """Contracts grouped into families linked by a shared organisation or
    legal entity name (directly or through other contracts).

    ``valid_plan_rows`` are raw plan rows that passed the plan rules (they
    still carry ``legal_entity_name``).  Returns contract_id, family_id (the
    smallest contract of its family) and family_size.
    """
    rows = valid_plan_rows.select("contract_id", "org_name", "legal_entity_name")
    links = (rows.where(F.col("org_name") != "")
             .select(F.col("contract_id").alias("node"),
                     F.concat(F.lit("org:"), F.col("org_name")).alias("via"))
             .union(rows.where(F.col("legal_entity_name") != "")
                    .select(F.col("contract_id").alias("node"),
                            F.concat(F.lit("entity:"), F.col("legal_entity_name")).alias("via"))))
    nodes = rows.select(F.col("contract_id").alias("node"))
    families = connected_components(nodes, links)
    sizes = families.groupBy("component").agg(F.count("*").alias("family_size"))
    return (families.join(sizes, "component")
            .select(F.col("node").alias("contract_id"), F.col("component").alias("family_id"),
                    "family_size"))


def mention_graph(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges of who mentions whom in posts with a non-NULL id.

    Nodes are every posting account and every mentioned account; an edge
    a -> b exists once when a post by a mentions b; self-edges are dropped.
    """
    posts = tweets.where(F.col("id").isNotNull()).select(
        F.col("user.screen_name").alias("src"),
        F.col("entities.user_mentions").alias("mentions"))
    mentioned = posts.select("src", F.explode("mentions.screen_name").alias("dst"))
    edges = (mentioned.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                             & (F.col("src") != F.col("dst")))
             .distinct())
    nodes = (posts.select(F.col("src").alias("node"))
             .union(mentioned.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    return nodes, edges


def mention_network_rank(tweets: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of accounts in the mention graph: screen_name, rank_score."""
    nodes, edges = mention_graph(tweets)
    ranks = pagerank(edges, nodes, damping=damping)
    return ranks.select(F.col("node").alias("screen_name"), "rank_score")
