"""Column functions for collected posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names the collector writes in front of the date.
WEEKDAYS = "(Mon|Tue|Wed|Thu|Fri|Sat|Sun)"


def tweet_time(column: str = "created_at") -> Column:
    """UTC timestamp of a post time such as 'Wed Jan 07 13:08:45 +0000 2015'.

    Spark's parser cannot read day names, so the day name is checked with a
    pattern and the rest (``MMM dd HH:mm:ss Z yyyy``) is parsed.  Anything
    that does not read gives NULL.
    """
    c = F.col(column)
    parsed = F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(c.rlike(f"^{WEEKDAYS} "), parsed)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def monday_of(day: Column) -> Column:
    """The Monday that starts the week of a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def hashtag_texts(entities: str = "entities") -> Column:
    """Texts of a post's hashtags in order; empty when entities exist but
    hold none, NULL when entities is NULL."""
    tags = F.transform(F.col(f"{entities}.hashtags"), lambda h: h["text"])
    return F.when(F.col(entities).isNotNull(), F.coalesce(tags, F.array().cast("array<string>")))


# A word: a letter or digit followed by letters, digits and apostrophes.
WORD_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}']*"


def words_of(column: str = "text") -> Column:
    """Lower-cased words of a text: runs of letters, digits and apostrophes."""
    words = F.regexp_extract_all(F.lower(F.col(column)), F.lit(WORD_PATTERN), 0)
    return F.filter(words, lambda w: w != "")
