"""Insurer families and account rank against brute-force computations."""

import numpy as np
from compare import data_dir

from planlens import jobs
from planlens.operators.graph import connected_components, pagerank
from planlens.plans import network
from planlens.sources import feeds


def union_find_components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in links:
        by_via.setdefault(via, []).append(node)
    for members in by_via.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_a_chain(spark):
    # A chain a-b-c-d through shared names, plus an isolated node and a pair.
    nodes = ["d", "c", "b", "a", "z", "x", "y"]
    links = [("a", "n1"), ("b", "n1"), ("b", "n2"), ("c", "n2"), ("c", "n3"), ("d", "n3"),
             ("x", "n4"), ("y", "n4")]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "node string, via string"))
    assert {r["node"]: r["component"] for r in got.collect()} == union_find_components(nodes,
                                                                                       links)


def test_insurer_families_match_union_find(spark):
    root = data_dir("odd")
    rows = jobs.valid_plan_rows(spark, root).select(
        "contract_id", "org_name", "legal_entity_name").collect()
    nodes = sorted({r[0] for r in rows})
    links = [(r[0], "org:" + r[1]) for r in rows if r[1]]
    links += [(r[0], "entity:" + r[2]) for r in rows if r[2]]
    want = union_find_components(nodes, links)
    got = network.insurer_families(jobs.valid_plan_rows(spark, root)).collect()
    assert {r["contract_id"]: r["family_id"] for r in got} == want
    sizes = {}
    for fam in want.values():
        sizes[fam] = sizes.get(fam, 0) + 1
    assert all(r["family_size"] == sizes[r["family_id"]] for r in got)


def power_iteration(nodes, edges, d=0.85, rounds=500):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[index[v]] for v in nodes if v not in out)
        new += d * dangling / n
        for s, targets in out.items():
            for t in targets:
                new[index[t]] += d * r[index[s]] / len(targets)
        r = new
    return {v: r[index[v]] for v in nodes}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "c"), ("e", "d")]
    nodes = ["a", "b", "c", "d", "e", "f"]
    got = pagerank(spark.createDataFrame(edges, "src string, dst string"),
                   spark.createDataFrame([(n,) for n in nodes], "node string")).collect()
    want = power_iteration(nodes, edges)
    scores = {r["node"]: r["rank_score"] for r in got}
    assert abs(sum(scores.values()) - 1.0) < 1e-9
    for node, value in want.items():
        assert abs(scores[node] - value) <= 1e-4 * value


def test_mention_rank_on_posts(spark):
    root = data_dir("sf0.001")
    tweets = feeds.read_tweets(spark, root)
    nodes_df, edges_df = network.mention_graph(tweets)
    nodes = sorted(r[0] for r in nodes_df.collect())
    edges = [(r["src"], r["dst"]) for r in edges_df.collect()]
    want = power_iteration(nodes, edges, rounds=300)
    got = {r["screen_name"]: r["rank_score"]
           for r in network.mention_network_rank(tweets).collect()}
    assert set(got) == set(nodes)
    for node, value in want.items():
        assert abs(got[node] - value) <= 1e-4 * value


def test_components_on_a_long_chain(spark):
    # Made-up chain n0 - n1 - ... - n99 through pairwise shared names, in shuffled order.
    nodes = [f"n{i:03d}" for i in range(100)]
    links = [(nodes[i], f"v{i}") for i in range(99)] + [(nodes[i + 1], f"v{i}") for i in range(99)]
    links = links[::7] + [x for i, x in enumerate(links) if i % 7]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes[::-1]], "node string"),
                               spark.createDataFrame(links, "node string, via string"))
    assert {r["component"] for r in got.collect()} == {"n000"}
    assert got.count() == 100
