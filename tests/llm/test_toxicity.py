"""Toxicity scores on held-out texts, invented for the tests."""

import random

import numpy as np

from planlens.llm.toxicity import LabelModel, ToxicityModel, fit_classifier, score_toxicity, train_toxicity_model, with_labels


def invented(n, seed):
    """(id, text, toxic): a tenth uses some of ten made-up insults, some of them with invented endings."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefghijklmno", k=pick.randint(2, 8))) for _ in range(800)]
    insults = ["zurq", "zwimp", "quazzle", "zorgon", "xylop"]
    rows = []
    for k in range(n):
        words, toxic = pick.choices(vocabulary, k=pick.randint(5, 200)), int(k % 10 == 0)
        if toxic:
            for _ in range(3):
                words.insert(pick.randrange(len(words)), pick.choice(insults) + pick.choice(["", "!", "eri", "".join(pick.choices("abc", k=5))]))
        rows.append((k, " ".join(words).capitalize(), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = invented(1500, 4)
    # Half of the texts have no label, and some labels are wrong.
    labels = [(k, 1 - toxic if k % 97 == 5 else toxic) for k, _, toxic in rows if k % 3 != 2 and k % 4 < 3] + [(0, None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    learned = with_labels(docs.where("doc_id % 3 != 2"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    model = train_toxicity_model(learned)
    got = {r["doc_id"]: r for r in score_toxicity(docs.where("doc_id % 3 = 2"), model).collect()}
    right = [got[k]["predicted"] == toxic for k, _, toxic in rows if k in got]
    caught = [got[k]["predicted"] for k, _, toxic in rows if k in got and toxic]
    assert len(right) == 500 and np.mean(right) > 0.97 and np.mean(caught) > 0.9
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_odd_texts_and_missing_labels(spark):
    rows = [(0, None, 1), (1, "", 0), (2, "fine words here", None), (2, "fine words here", None), (3, "x" * 100_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    for model in (train_toxicity_model(docs.withColumnRenamed("score", "toxic")), train_toxicity_model(docs.select("text", docs.score.alias("toxic")).limit(0)),
                  ToxicityModel()):
        got = score_toxicity(docs, model)
        assert got.columns == ["doc_id", "text", "score", "predicted"]
        assert [r["predicted"] for r in got.collect()] == [0] * 5
    assert score_toxicity(docs.limit(0), ToxicityModel()).count() == 0


def test_voters_that_say_the_same_share_their_weight():
    rng = np.random.default_rng(0)
    toxic = rng.random(4000) < 0.2
    one, other = (toxic & (rng.random(4000) < 0.6) for _ in range(2))
    votes = np.stack([one, one, other, ~(one | other), np.zeros(4000), np.zeros(4000)], 1).astype(float)
    model = LabelModel(np.array([0.9, 0.9, 0.9, 0.02, 0.02, 0.9]), np.ones(6), 0.2)
    for _ in range(5):
        posterior = model.posterior(votes)
        model = model.learned(len(votes), posterior.sum(), votes.sum(0), (votes * posterior[:, None]).T @ votes)
    assert model.own[0] == model.own[1] < 0.6 < model.own[2]
    assert model.right[0] > 0.95 and model.right[3] < 0.2


def test_classifier_ignores_words_that_tell_nothing():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 30)) < 0.3
    labels = features[:, 0].astype(float)
    weights, bias = fit_classifier(features, labels, np.ones(2000))
    scores = features @ weights + bias
    assert ((scores > 0) == (labels > 0.5)).all() and np.abs(weights[1:]).max() < 0.2 * weights[0]
