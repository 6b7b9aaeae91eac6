"""Periodic runs against brute force, on texts made up for the tests."""

import random

import numpy as np
import pytest

from planlens.llm.periodic import collapse_runs, runs_of, suspects
from planlens.llm.words import mix


def all_runs(words, least_words=6, least_periods=4):
    """Every run, found by comparing the words with those each period before."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        at = period
        while at < len(words):
            if words[at] == words[at - period]:
                start = at - period
                while at < len(words) and words[at] == words[at - period]:
                    at += 1
                if at - start >= max(least_words, least_periods * period):
                    found.setdefault((start, at), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping(pick, length, kinds):
    words = [pick.randrange(kinds) for _ in range(length)]
    for _ in range(pick.randrange(4)):
        start, period = pick.randrange(length), pick.randrange(1, 9)
        for k in range(start + period, min(length, start + pick.randrange(1, 60))):
            words[k] = words[k - period]
    return words


@pytest.mark.parametrize(("least_words", "least_periods"), [(6, 4), (1, 4), (12, 5)])
def test_runs_match_brute_force(least_words, least_periods):
    pick = random.Random(1)
    for _ in range(400):
        words = looping(pick, pick.randint(1, 80), pick.choice([1, 2, 3, 10]))
        assert runs_of(words, least_words, least_periods) == all_runs(words, least_words, least_periods)


def test_no_run_is_left_out_beforehand():
    pick = random.Random(2)
    for _ in range(200):
        texts = [looping(pick, pick.randint(1, 120), pick.choice([1, 2, 3, 10, 50])) for _ in range(4)] + [[]]
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        parts = suspects(mix(np.array(sum(texts, []), np.uint64)), first, 6, 4)
        for text, words in enumerate(texts):
            for start, length, _ in all_runs(words):
                begin = first[text] + start
                assert any(t == text and a <= begin and begin + length <= b for t, a, b in parts)


def test_texts_keep_the_first_period_of_each_run(spark):
    texts = ["so it goes on and on and on and on and on\nthen stops", "a a a a a", "a a a a a a", None, "", " \t ", "\x85 x",
             " ".join(["über den Fluß"] * 5000)]
    rows = [(k, t, "runs of its own") for k, t in enumerate(texts)] + [(0, texts[0], "again")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").drop("runs"))
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got.collect()]
    first = (0, [(3, 9, 2)], "so it goes on and then stops")
    assert sorted(found, key=str) == sorted([
        first, first, (1, [], "a a a a a"), (2, [(0, 6, 1)], "a"), (3, [], ""), (4, [], ""), (5, [], ""), (6, [], "\x85 x"),
        (7, [(0, 15000, 3)], "über den Fluß")], key=str)
    assert collapse_runs(got.limit(0)).columns == got.columns and collapse_runs(got.limit(0)).count() == 0
