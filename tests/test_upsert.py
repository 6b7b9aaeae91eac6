"""Merging a batch into a keyed table."""

import os

from planlens.plans import curation
from planlens.schemas import PLAN_COUNTY_COLUMNS

SCHEMA = ", ".join(f"{c} string" for c in PLAN_COUNTY_COLUMNS)


def test_merge_replaces_batch_keys_and_keeps_the_rest(spark, scratch):
    path = os.path.join(scratch, "plans")
    # Made-up plan rows for the test.
    old = [("H1", "001", "0", "Old", "Gold", "HMO", "01001"),
           ("H1", "001", "0", "Old", "Gold", "HMO", "01001"),   # repeated row
           ("H2", "001", "0", "Keep", "Silver", "PPO", "01001")]
    new = [("H1", "001", "0", "New", "Gold", "HMO", "01001"),
           ("H3", "002", "1", "Added", "Bronze", "HMO", "25003")]
    curation.write_keyed_table(spark.createDataFrame(old, SCHEMA), path)
    batch = spark.createDataFrame(new, SCHEMA)
    first = sorted(tuple(r) for r in curation.upsert_table(spark, path, batch).collect())
    again = sorted(tuple(r) for r in curation.upsert_table(spark, path, batch).collect())
    assert first == again == sorted([new[0], old[2], new[1]])


def test_merge_rewrites_only_touched_partitions(spark, scratch):
    path = os.path.join(scratch, "plans")
    rows = [(f"H{i}", "001", "0", "Org", "Plan", "HMO", "01001") for i in range(200)]
    curation.write_keyed_table(spark.createDataFrame(rows, SCHEMA), path)
    before = {d: sorted(os.listdir(os.path.join(path, d)))
              for d in os.listdir(path) if d.startswith(curation.KEY_BUCKET)}
    batch = spark.createDataFrame([("H7", "001", "0", "Other", "Plan", "HMO", "01001")], SCHEMA)
    out = curation.upsert_table(spark, path, batch)
    assert out.count() == 200
    after = {d: sorted(os.listdir(os.path.join(path, d)))
             for d in os.listdir(path) if d.startswith(curation.KEY_BUCKET)}
    changed = [d for d in before if before[d] != after[d]]
    assert len(changed) == 1
