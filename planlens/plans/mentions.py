"""Insurer mentions in collected social posts.

A text *mentions* a keyword when it contains it as a case-sensitive
substring; several occurrences count once and NULL text mentions nothing.
The keyword list is a short list of brands; it is read first and matched inside
each row (:func:`planlens.operators.joins.join_keyword_mentions`), so matching
is one pass over the posts with no join and no shuffle.  Counting then shuffles
only (keyword, id) pairs, after map-side partial aggregation, so a keyword
mentioned by a third of all posts costs one partial row per task.

"Posts" are distinct non-NULL ids: resent copies of a post count once, and a
post mentions a keyword when any of its copies does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import hashtag_texts, monday_of, tweet_time, utc_day, words_of
from ..operators.joins import join_keyword_mentions
from ..operators.ranking import top_k


def flatten_tweets(tweets: DataFrame) -> DataFrame:
    """Posts with the fields used downstream pulled out of the nested schema."""
    return tweets.select(
        "id",
        tweet_time("created_at").alias("created_at"),
        "text",
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.followers_count").alias("followers_count"),
        F.col("retweeted_status.retweet_count").alias("retweet_count"),
        F.col("retweeted_status.text").alias("retweeted_text"),
        hashtag_texts("entities").alias("hashtags"),
    )


def tweet_texts(tweets: DataFrame) -> DataFrame:
    """The top-level text of every post, NULLs and repeats kept."""
    return tweets.select("text")


def mention_pairs(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """One (text, word) row per text row and keyword it contains."""
    return join_keyword_mentions(texts.select("text"), keywords).select("text", "word")


def mention_counts(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Number of text rows mentioning each keyword, as a double ``presence``.

    Keywords without a mention are absent.
    """
    return (join_keyword_mentions(texts.select("text"), keywords)
            .groupBy("word").agg(F.count("text").cast("double").alias("presence")))


def top_presence(presence: DataFrame, k: int | None = 5) -> DataFrame:
    """The k keywords of a (word, presence) table with the most mentions, as
    ``(provider, presence)``; ties go to the smaller name."""
    out = presence.select(F.col("word").alias("provider"), "presence")
    return top_k(out, ["presence", "provider"], k, descending=["presence"])


def top_providers(tweets: DataFrame, keywords: DataFrame, k: int | None = 5) -> DataFrame:
    """The k insurers named in the most post texts, as ``(provider, presence)``."""
    return top_presence(mention_counts(tweet_texts(tweets), keywords), k)


def post_mentions(tweets: DataFrame, keywords: DataFrame, text_col: str = "text",
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of posts with a non-NULL id joined to the keywords their text contains."""
    rows = tweets.where(F.col("id").isNotNull()).select(
        "id", F.col(text_col).alias("text"), *extra)
    return join_keyword_mentions(rows, keywords)


def distinct_post_counts(tweets: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct posts mentioning each keyword (keywords with a mention only)."""
    pairs = post_mentions(tweets, keywords).select("word", "id").distinct()
    return pairs.groupBy("word").agg(F.count("*").alias("posts"))


def mentions_any_case(tweets: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct posts per keyword when letter case is ignored; every keyword listed."""
    lowered = tweets.select("id", F.lower("text").alias("text"))
    words = keywords.select("word", F.lower("word").alias("lword"))
    pairs = (post_mentions(lowered, words.select(F.col("lword").alias("word")))
             .select(F.col("word").alias("lword"), "id").distinct())
    counts = pairs.groupBy("lword").agg(F.count("*").alias("posts"))
    return (words.join(counts, "lword", "left")
            .select("word", F.coalesce("posts", F.lit(0)).cast("long").alias("posts")))


def dedupe_tweets(tweets: DataFrame) -> DataFrame:
    """One row per non-NULL id; which copy survives is not specified."""
    return tweets.where(F.col("id").isNotNull()).dropDuplicates(["id"])


def daily_mentions(tweets: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct posts per UTC day of posting and keyword."""
    rows = tweets.withColumn("day", utc_day(tweet_time("created_at")))
    pairs = (post_mentions(rows.where(F.col("day").isNotNull()), keywords, extra=("day",))
             .select("day", "word", "id").distinct())
    return pairs.groupBy("day", "word").agg(F.count("*").alias("posts"))


def follower_weighted_mentions(tweets: DataFrame, keywords: DataFrame) -> DataFrame:
    """Posts, follower reach and distinct accounts per keyword.

    A post's followers are the largest ``followers_count`` among its mentioning
    copies (NULL counts as 0).
    """
    rows = tweets.select("id", "text", F.col("user.screen_name").alias("screen_name"),
                         F.coalesce(F.col("user.followers_count"), F.lit(0)).alias("followers"))
    pairs = post_mentions(rows, keywords, extra=("screen_name", "followers"))
    per_post = pairs.groupBy("word", "id").agg(F.max("followers").alias("followers"))
    posts = per_post.groupBy("word").agg(F.count("*").alias("posts"),
                                         F.sum("followers").cast("long").alias("reach"))
    accounts = (pairs.where(F.col("screen_name").isNotNull())
                .groupBy("word").agg(F.countDistinct("screen_name").alias("accounts")))
    return (posts.join(accounts, "word", "left")
            .select("word", "posts", "reach",
                    F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts")))


def retweet_inclusive_mentions(tweets: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct posts whose own text or reshared text mentions each keyword."""
    own = post_mentions(tweets, keywords).select("word", "id", F.lit(True).alias("own"))
    shared = (post_mentions(tweets.select("id", F.col("retweeted_status.text").alias("rt")),
                            keywords, text_col="rt")
              .select("word", "id", F.lit(False).alias("own")))
    per_post = own.unionByName(shared).groupBy("word", "id").agg(F.max("own").alias("own"))
    return per_post.groupBy("word").agg(
        F.count("*").alias("posts"),
        F.count(F.when(F.col("own"), 1)).alias("own_posts"))


def approx_distinct_posters(tweets: DataFrame, keywords: DataFrame,
                            rsd: float = 0.005) -> DataFrame:
    """Estimated distinct accounts per keyword with HyperLogLog++.

    ``rsd`` is the relative standard deviation of the sketch; 0.005 (2^16
    registers, about 48 KB per keyword) keeps the estimate within 2% for
    nearly every keyword.  Sketches are merged map-side, so the shuffle
    carries one sketch per task and keyword, whatever the number of posts.
    """
    rows = tweets.select("id", "text", F.col("user.screen_name").alias("screen_name"))
    pairs = join_keyword_mentions(rows.where(F.col("text").isNotNull()), keywords)
    return pairs.groupBy("word").agg(
        F.approx_count_distinct("screen_name", rsd).alias("posters"))


def latest_labels(labels: DataFrame) -> DataFrame:
    """One label per post: the latest by time, ties to the smallest sentiment."""
    w = Window.partitionBy("tweet_id").orderBy(F.col("labeled_at").desc(),
                                               F.col("sentiment").asc())
    return (labels.withColumn("_n", F.row_number().over(w)).where("_n = 1")
            .select(F.col("tweet_id").alias("id"), "sentiment"))


def sentiment_share(tweets: DataFrame, labels: DataFrame, keywords: DataFrame) -> DataFrame:
    """Label counts and the negative share of labelled posts per keyword."""
    pairs = post_mentions(tweets, keywords).select("word", "id").distinct()
    labelled = pairs.join(latest_labels(labels), "id")
    return (labelled.groupBy("word").agg(
        F.count("*").alias("labelled"),
        F.count(F.when(F.col("sentiment") == "positive", 1)).alias("positive"),
        F.count(F.when(F.col("sentiment") == "negative", 1)).alias("negative"),
        F.count(F.when(F.col("sentiment") == "neutral", 1)).alias("neutral"))
        .withColumn("share_negative", F.col("negative") / F.col("labelled")))


def top_hashtags(tweets: DataFrame, k: int | None = 20) -> DataFrame:
    """The most used hashtags (lower-cased) over distinct posts."""
    tags = (tweets.where(F.col("id").isNotNull())
            .select("id", F.explode(F.col("entities.hashtags")).alias("h"))
            .select("id", F.lower(F.col("h.text")).alias("tag"))
            .where(F.col("tag").isNotNull() & (F.col("tag") != ""))
            .distinct())
    counts = tags.groupBy("tag").agg(F.count("*").alias("posts"))
    return top_k(counts, ["posts", "tag"], k, descending=["posts"])


def top_words(tweets: DataFrame, k: int | None = 50) -> DataFrame:
    """The most frequent words over all post texts, with their counts.

    Words are counted exactly with a map-side combined aggregation, so the
    stated frequency error (``max_error``) is zero; the shuffle carries one
    partial count per distinct word and task, not the words themselves, and
    the top-k merge keeps only k rows per task.
    """
    words = tweets.select(F.explode(words_of("text")).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.count("*").alias("occurrences"))
    ranked = top_k(counts, ["occurrences", "word"], k, descending=["occurrences"])
    return ranked.select("word", "occurrences", F.lit(0).cast("long").alias("max_error"))


def plans_of_top_insurers(top: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan keys whose organisation name contains one of the top providers.

    ``top`` is small by construction (a top-k result); it is matched against
    the organisation names like a keyword list.  ``counties`` counts the distinct counties of each
    (provider, organisation, plan name) across all plan rows.
    """
    matched = join_keyword_mentions(plans.where(F.col("org_name").isNotNull()),
                                    top.select("provider"), text_col="org_name",
                                    word_col="provider")
    keys = matched.select("provider", "county_fips", "org_name", "plan_name").distinct()
    counties = (keys.groupBy("provider", "org_name", "plan_name")
                .agg(F.countDistinct("county_fips").alias("counties")))
    return (keys.join(counties, ["provider", "org_name", "plan_name"], "inner")
            .select("provider", "county_fips", "org_name", "plan_name", "counties"))


def weekly_mention_trend(tweets: DataFrame, keywords: DataFrame) -> DataFrame:
    """Distinct posts per insurer and UTC week, with the change from the week before.

    Weeks start on Monday.  Counts are aggregated first, so the window that
    looks back one week sees one row per keyword and week, however often a
    keyword is mentioned.  ``previous_posts`` is 0 for a keyword's first week
    or when it had no mention the week before.
    """
    rows = tweets.withColumn("week", monday_of(utc_day(tweet_time("created_at"))))
    pairs = (post_mentions(rows.where(F.col("week").isNotNull()), keywords, extra=("week",))
             .select("week", "word", "id").distinct())
    counts = pairs.groupBy("word", "week").agg(F.count("*").alias("posts"))
    w = Window.partitionBy("word").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev_posts = F.lag("posts").over(w)
    consecutive = F.date_add(prev_week, 7) == F.col("week")
    return (counts
            .withColumn("previous_posts",
                        F.when(consecutive, prev_posts).otherwise(F.lit(0)).cast("long"))
            .withColumn("change", F.col("posts") - F.col("previous_posts"))
            .select(F.col("week").alias("week_start"), "word", "posts", "previous_posts",
                    "change"))
