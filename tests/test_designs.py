"""Benefit designs: identical sets, similar sets and cost clusters."""

import itertools
import random

import numpy as np
from compare import data_dir

from planlens import jobs
from planlens.plans import designs
from planlens.schemas import PLAN_SERVICE_COLUMNS


def services_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PLAN_SERVICE_COLUMNS))


def made_up_services(spark):
    base = [("1", f"sentence {i}") for i in range(10)]
    segments = {
        ("H1", "001", "0"): base,
        ("H1", "001", "1"): base[::-1] + base[:2],          # same set as H1/001/0
        ("H2", "001", "0"): base[:9] + [("1", "other")],      # 9 of 11 shared
        ("H3", "001", "0"): base[:5],                         # half
        ("H4", "001", "0"): base[:9] + [(None, "sentence 9")],  # NULL code is a value
    }
    rows = [(*seg, "c", code, text) for seg, elems in segments.items() for code, text in elems]
    return services_frame(spark, rows), segments


def test_identical_designs(spark):
    services, _ = made_up_services(spark)
    got = sorted(tuple(r) for r in designs.identical_designs(services).collect())
    assert got == [("H1", "001", "0", "H1|001|0", 2), ("H1", "001", "1", "H1|001|0", 2)]


def test_similar_designs_come_back_as_pairs(spark):
    # Made-up sentences: H2 repeats H1 with other amounts, H3 changes one sentence in twelve, H4 is unlike.
    words = [f"Visit type {chr(97 + i)} costs <b>$%d</b> each" for i in range(12)]
    texts = {"H1": [w % 10 for w in words], "H2": [w % 25 for w in words],
             "H3": [w % 10 for w in words[:-1]] + ["Another benefit"], "H4": [f"Other {w}" % 10 for w in words]}
    rows = [(c, "001", "0", "10", t) for c, own in texts.items() for t in own]
    services = spark.createDataFrame(rows, "contract_id string, plan_id string, segment_id string, "
                                           "category_code string, benefit string")
    pairs = {(r["segment"][:2], r["similar_to"][:2]): r["similarity"]
             for r in designs.similar_designs(services, least=0.7).collect()}
    assert pairs[("H2", "H1")] == 1.0
    assert ("H3", "H1") in pairs
    assert not any("H4" in pair for pair in pairs)


def test_similar_designs_against_brute_force(spark):
    # Made-up families: variants of a few designs, each with some sentences changed, and a few repeated sets.
    pick = random.Random(4)
    sets = {}
    for family in range(5):
        base = [f"{family} {chr(97 + i)}" for i in range(20)]
        for k in range(12):
            changed = set(pick.sample(range(20), pick.randint(0, 4)))
            sets[f"H{family}|{k:03}|0"] = frozenset(f"{s} {pick.choice('xyz')}" if i in changed else s for i, s in enumerate(base))
    letters = {str(d): chr(65 + d) for d in range(10)}  # numbers in sentences don't count
    rows = [(*segment.split("|"), "10", "".join(letters.get(c, c) for c in text)) for segment, own in sets.items() for text in own]
    services = spark.createDataFrame(rows, "contract_id string, plan_id string, segment_id string, "
                                           "category_code string, benefit string")
    first = {}
    for segment in sorted(sets):
        first.setdefault(sets[segment], segment)
    expected = {(s, first[own]): 1.0 for s, own in sets.items() if s != first[own]}
    for a, b in itertools.combinations(sorted(first.values()), 2):
        similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if similarity >= 0.8:
            expected[b, a] = similarity
    got = designs.similar_designs(services).collect()
    assert len(got) == len(expected)
    assert {(r["segment"], r["similar_to"]): r["similarity"] for r in got} == expected


def test_cost_clusters_are_tighter_than_chance(spark):
    root = data_dir("sf0.01")
    services, plans = jobs.curated_services(spark, root), jobs.curated_plans(spark, root)
    # A made-up segment whose only sentence has no category code.
    odd = spark.createDataFrame([("H0", "001", "0", None, "text")], "contract_id string, plan_id string, "
                                "segment_id string, category_code string, benefit string")
    offered = plans.select("contract_id", "plan_id", "segment_id").union(odd.select("contract_id", "plan_id", "segment_id"))
    clusters = designs.plan_cost_clusters(services.unionByName(odd, allowMissingColumns=True), offered, k=4).toPandas()
    assert (clusters.contract_id == "H0").sum() == 1
    costs = np.log1p(clusters[[c for c in clusters if c == "premium" or c.startswith("copay_")]].astype(float).fillna(0))

    def spread(labels):  # squared distance from the middle of each cluster
        return float(((costs - costs.groupby(labels).transform("mean")) ** 2).to_numpy().sum())

    shuffled = clusters.cluster.sample(frac=1, random_state=1).to_numpy()
    assert spread(clusters.cluster.to_numpy()) < 0.8 * spread(shuffled)
