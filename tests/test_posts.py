"""Post jobs without a SQL statement, checked against brute force in Python."""

import os
from collections import Counter

import regex
from compare import data_dir

from planlens import jobs
from planlens.plans.posts import load_posts
from planlens.sources import feeds

WORD = regex.compile(r"[\p{L}\p{N}][\p{L}\p{N}']*")


def test_top_words_match_a_plain_count(spark):
    root = data_dir("sf0.001")
    texts = [r[0] for r in feeds.read_tweets(spark, root).select("text").collect()]
    counts = Counter(w for t in texts if t for w in WORD.findall(t.lower()))
    got = jobs.approx_top_mentioned_words(spark, root).collect()
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:len(got)]
    assert [(r["word"], r["occurrences"]) for r in got] == want
    assert all(r["max_error"] == 0 for r in got)


def test_dedupe_keeps_one_real_row_per_id(spark):
    root = data_dir("odd")
    tweets = feeds.read_tweets(spark, root)
    source = {}
    for r in tweets.collect():
        if r["id"] is not None:
            source.setdefault(r["id"], []).append(r)
    got = jobs.dedupe_tweets(spark, root).collect()
    assert len(got) == len(source) == len({r["id"] for r in got})
    for r in got:
        assert r in source[r["id"]]


def test_days_do_not_depend_on_the_session_time_zone(spark):
    root = data_dir("sf0.01")
    before = sorted(tuple(r) for r in jobs.daily_insurer_mentions(spark, root).collect())
    weeks = sorted(tuple(r) for r in jobs.weekly_mention_trend(spark, root).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(tuple(r) for r in jobs.daily_insurer_mentions(spark, root).collect()) == before
        assert sorted(tuple(r) for r in jobs.weekly_mention_trend(spark, root).collect()) == weeks
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_loading_posts_sets_broken_lines_aside(spark, scratch):
    # Lines made up for the test; the third is cut, the fourth holds two posts.
    lines = ['{"id":9007199254740993,"text":"a\\nb \\u00e9 ","user":{},"entities":{"hashtags":[{"text":"z"},{"text":"a"}],"urls":[]}}',
             '{"id":1}', '{"id":2,"text":"cu', '{"id":3}{"id":4}', "", '{"deleted":{"id":5}}', '{"id":"six"}', '{"id":1}']
    for k, part in enumerate((lines[:4], lines[4:])):
        with open(os.path.join(scratch, f"{k}.json"), "w") as f:
            f.write("\n".join(part))
    paths = [os.path.join(scratch, f"{k}.json") for k in (0, 1)]
    out = os.path.join(scratch, "out")
    for _ in range(2):
        stored = load_posts(spark, paths, out)
    rows = {r["id"]: r for r in stored.collect()}
    assert stored.count() == 3 and set(rows) == {1, 9007199254740993}
    post = rows[9007199254740993]
    assert post["text"] == "a\nb é " and [h["text"] for h in post["entities"]["hashtags"]] == ["z", "a"]
    assert post["entities"]["urls"] == [] and post["entities"]["user_mentions"] is None
    assert post["user"] is not None and post["user"]["name"] is None and rows[1]["user"] is None
    broken = [r[0] for r in spark.read.parquet(f"{out}/broken_lines").collect()]
    assert sorted(broken) == sorted([lines[2], lines[3], lines[5], lines[6]])
