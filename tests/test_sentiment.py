"""Sentiment learned from hand labels."""

from compare import data_dir

from planlens import jobs
from planlens.plans import sentiment
from planlens.sources import feeds


def test_holdout_accuracy(spark):
    root = data_dir("sf0.01")
    acc = sentiment.holdout_accuracy(feeds.read_tweets(spark, root),
                                     feeds.read_sentiment_labels(spark, root))
    assert acc >= 0.6


def test_every_unlabelled_post_gets_a_label(spark):
    root = data_dir("odd")
    tweets = feeds.read_tweets(spark, root)
    labels = feeds.read_sentiment_labels(spark, root)
    got = jobs.tweet_sentiment_model(spark, root)
    want = (tweets.where("id IS NOT NULL AND text IS NOT NULL").select("id").distinct()
            .join(labels.selectExpr("tweet_id AS id"), "id", "left_anti"))
    assert got.count() == want.count() == got.select("id").distinct().count()
    assert {r[0] for r in got.select("sentiment").distinct().collect()} <= set(sentiment.LABELS)
