"""Post sentiment learned from hand labels (Spark ML).

A post's label is its latest label row (ties to the smallest sentiment).
Words and word pairs of the text are hashed into a sparse vector, weighted by
inverse document frequency, and a multinomial logistic regression is fitted.
Training, scoring and evaluation are Spark ML jobs over DataFrames; no post
text passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .mentions import latest_labels

LABELS = ["negative", "neutral", "positive"]


def labelled_posts(tweets: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct posts with text, split into (labelled, unlabelled).

    A post with several copies keeps one text (the smallest), so each id
    appears once.
    """
    posts = (tweets.where(F.col("id").isNotNull() & F.col("text").isNotNull())
             .groupBy("id").agg(F.min("text").alias("text")))
    latest = latest_labels(labels)
    labelled = posts.join(latest, "id")
    unlabelled = posts.join(labels.select(F.col("tweet_id").alias("id")), "id", "left_anti")
    return labelled, unlabelled


def sentiment_pipeline(num_features: int = 1 << 16, max_iter: int = 50):
    """Words and word pairs, hashed and IDF-weighted, into a multinomial logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer

    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}':()]+",
                       toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(family="multinomial", regParam=0.02, elasticNetParam=0.0,
                           maxIter=max_iter),
    ])


def with_label_index(posts: DataFrame) -> DataFrame:
    """Adds ``label``, the position of the sentiment in ``LABELS``."""
    index = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(LABELS))):
        index = F.when(F.col("sentiment") == name, F.lit(float(i))).otherwise(index)
    return posts.withColumn("label", index).where(F.col("label").isNotNull())


def fit_sentiment(train: DataFrame):
    """The fitted pipeline for posts with ``text`` and ``sentiment``."""
    return sentiment_pipeline().fit(with_label_index(train))


def predicted_labels(model, posts: DataFrame) -> DataFrame:
    """id and predicted sentiment for each post."""
    names = F.array(*[F.lit(x) for x in LABELS])
    return (model.transform(posts)
            .select("id", names[F.col("prediction").cast("int")].alias("sentiment")))


def holdout_accuracy(tweets: DataFrame, labels: DataFrame, holdout_mod: int = 5) -> float:
    """Accuracy on labelled posts whose id is divisible by ``holdout_mod``,
    for a model trained on the other labelled posts."""
    labelled, _ = labelled_posts(tweets, labels)
    held = F.col("id") % holdout_mod == 0
    model = fit_sentiment(labelled.where(~held))
    scored = predicted_labels(model, labelled.where(held)).join(
        labelled.select("id", F.col("sentiment").alias("truth")), "id")
    row = scored.agg(F.avg((F.col("sentiment") == F.col("truth")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else 0.0


def label_unlabelled_posts(tweets: DataFrame, labels: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Sentiment for every distinct post with text and no label row.

    Posts whose id is divisible by ``holdout_mod`` are kept out of training so
    they can measure the model (see :func:`holdout_accuracy`).
    """
    labelled, unlabelled = labelled_posts(tweets, labels)
    model = fit_sentiment(labelled.where(F.col("id") % holdout_mod != 0))
    return predicted_labels(model, unlabelled)
