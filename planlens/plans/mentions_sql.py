"""SQL statements of the post and mention results (DuckDB dialect).

Written independently of the DataFrame code so the two check each other in
the tests.  Each constant is named for what it computes.
"""

from .ranking_sql import CURATED_TABLES_CTE

POST_TIME = ("timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y'))")

READ_TWEETS_SQL = f"""
SELECT id, {POST_TIME} AS created_at, text, "user".screen_name AS screen_name,
       "user".followers_count AS followers_count,
       retweeted_status.retweet_count AS retweet_count,
       retweeted_status.text AS retweeted_text,
       CASE WHEN entities IS NULL THEN NULL
            ELSE coalesce(list_transform(entities.hashtags, lambda h: h.text), []) END AS hashtags
FROM tweets
"""

TWEET_TEXTS_SQL = "SELECT text FROM tweets"

INSURER_KEYWORD_LIST_SQL = "SELECT word FROM insurer_keywords"

INSURER_MENTION_PAIRS_SQL = """
SELECT t.text, k.word FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
"""

INSURER_MENTION_COUNTS_SQL = """
SELECT k.word, CAST(count(t.text) AS DOUBLE) AS presence
FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
GROUP BY k.word
"""

TOP_INSURER_MENTIONS_SQL = """
SELECT k.word AS provider, CAST(count(t.text) AS DOUBLE) AS presence
FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
GROUP BY k.word
ORDER BY presence DESC, provider ASC
LIMIT 5
"""

APPEND_MENTION_COUNTS_SQL = """
WITH counts AS (
  SELECT k.word AS provider, CAST(count(t.text) AS DOUBLE) AS presence
  FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
  GROUP BY k.word
)
SELECT * FROM counts UNION ALL SELECT * FROM counts
"""

INSURER_MENTIONS_ANY_CASE_SQL = """
SELECT k.word, count(DISTINCT t.id) AS posts
FROM insurer_keywords k
LEFT JOIN tweets t ON t.id IS NOT NULL AND strpos(lower(t.text), lower(k.word)) > 0
GROUP BY k.word
"""

DAILY_INSURER_MENTIONS_SQL = f"""
SELECT CAST({POST_TIME} AS DATE) AS day, k.word, count(DISTINCT t.id) AS posts
FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
WHERE t.id IS NOT NULL AND {POST_TIME} IS NOT NULL
GROUP BY ALL
"""

FOLLOWER_WEIGHTED_MENTIONS_SQL = """
WITH pairs AS (
  SELECT k.word, t.id, t."user".screen_name AS screen_name,
         coalesce(t."user".followers_count, 0) AS followers
  FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
  WHERE t.id IS NOT NULL
),
per_post AS (SELECT word, id, max(followers) AS followers FROM pairs GROUP BY ALL),
posts AS (SELECT word, count(*) AS posts, CAST(sum(followers) AS BIGINT) AS reach
          FROM per_post GROUP BY word),
accounts AS (SELECT word, count(DISTINCT screen_name) AS accounts FROM pairs GROUP BY word)
SELECT p.word, p.posts, p.reach, coalesce(a.accounts, 0) AS accounts
FROM posts p LEFT JOIN accounts a USING (word)
"""

RETWEET_INCLUSIVE_MENTIONS_SQL = """
WITH hits AS (
  SELECT k.word, t.id, strpos(t.text, k.word) > 0 AS own
  FROM tweets t JOIN insurer_keywords k
    ON strpos(t.text, k.word) > 0 OR strpos(t.retweeted_status.text, k.word) > 0
  WHERE t.id IS NOT NULL
)
SELECT word, count(DISTINCT id) AS posts, count(DISTINCT CASE WHEN own THEN id END) AS own_posts
FROM hits GROUP BY word
"""

DISTINCT_POSTERS_SQL = """
SELECT k.word, count(DISTINCT t."user".screen_name) AS posters
FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
GROUP BY k.word
"""

INSURER_SENTIMENT_SHARE_SQL = """
WITH latest AS (
  SELECT tweet_id AS id, sentiment FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id
                                 ORDER BY labeled_at DESC, sentiment ASC) AS n
    FROM tweet_sentiment_labels) WHERE n = 1
),
pairs AS (
  SELECT DISTINCT k.word, t.id
  FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
  WHERE t.id IS NOT NULL
)
SELECT word, count(*) AS labelled,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment = 'negative') / count(*) AS share_negative
FROM pairs JOIN latest USING (id)
GROUP BY word
"""

TOP_HASHTAGS_SQL = """
WITH tags AS (
  SELECT DISTINCT id, lower(h.text) AS tag
  FROM (SELECT id, unnest(entities.hashtags) AS h FROM tweets WHERE id IS NOT NULL)
  WHERE h.text IS NOT NULL AND h.text <> ''
)
SELECT tag, count(*) AS posts FROM tags GROUP BY tag
ORDER BY posts DESC, tag ASC
LIMIT 20
"""

PLANS_OF_TOP_MENTIONED_INSURERS_SQL = "WITH " + CURATED_TABLES_CTE + """,
top AS (
  SELECT k.word AS provider, count(t.text) AS presence
  FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
  GROUP BY k.word ORDER BY presence DESC, provider ASC LIMIT 5
),
keys AS (
  SELECT DISTINCT top.provider, p.county_fips, p.org_name, p.plan_name
  FROM plans p JOIN top ON strpos(p.org_name, top.provider) > 0
)
SELECT provider, county_fips, org_name, plan_name,
       count(DISTINCT county_fips) OVER (PARTITION BY provider, org_name, plan_name) AS counties
FROM keys
"""

HOURLY_INSURER_MENTIONS_SQL = f"""
SELECT date_trunc('hour', t.ts) AS window_start, k.word, count(*) AS mentions
FROM (SELECT {POST_TIME} AS ts, text FROM tweets) t
JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
WHERE t.ts IS NOT NULL
GROUP BY ALL
"""

WEEKLY_MENTION_TREND_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT CAST(date_trunc('week', {POST_TIME}) AS DATE) AS week, k.word, t.id
  FROM tweets t JOIN insurer_keywords k ON strpos(t.text, k.word) > 0
  WHERE t.id IS NOT NULL AND {POST_TIME} IS NOT NULL
),
counts AS (SELECT word, week, count(*) AS posts FROM pairs GROUP BY ALL),
looked_back AS (
  SELECT word, week, posts,
         CASE WHEN lag(week) OVER w + INTERVAL 7 DAY = week THEN lag(posts) OVER w ELSE 0 END
           AS previous_posts
  FROM counts WINDOW w AS (PARTITION BY word ORDER BY week)
)
SELECT week AS week_start, word, posts, previous_posts, posts - previous_posts AS change
FROM looked_back
"""
