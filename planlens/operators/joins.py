"""Joins between plans and benefit sentences, and between posts and keywords.

Plans and benefit sentences pair on contract and plan (segment is not part of
the key unless asked for).  Both sides are large and one national contract
holds a large share of each, so the full pairing is left to a shuffled
sort-merge join whose skewed partitions adaptive execution splits
(``spark.sql.adaptive.skewJoin.enabled``).  The reports never need the full
pairing: they first reduce the benefit side to one row per join key (partial
aggregation happens map-side, so a hot key costs one row per task), and a
semi-join answers "has at least one matching sentence" without multiplying
rows.  Spark turns a side into a broadcast only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold``.

Posts and keywords are not joined: the keyword list is short by its nature and is
matched inside each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import JOIN_KEY, SEGMENT_KEY


def join_keys(match_segment: bool) -> list[str]:
    """Columns pairing plans with benefit sentences."""
    return SEGMENT_KEY if match_segment else JOIN_KEY


# A join key whose plan and benefit rows would pair up into more than this
# many output rows is spread over several tasks.
PAIRS_PER_TASK = 5_000_000

# Bytes of sentences that a task of the full pairing joins, on average.  Parquet stores a value once and
# numbers its copies as long as the different values of a column chunk take up to 1 MB.
SENTENCE_BYTES_PER_TASK = 640 << 10


def pair_splits(plans: DataFrame, services: DataFrame, keys: Sequence[str],
                pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Keys whose pairing takes several tasks, with the number of ``splits``.

    The side with fewer rows is repeated for each split (``repeat_plans`` tells
    which) and the other is spread over them, so there are never more splits than
    rows to spread.  Rows are counted with map-side combined aggregations.
    """
    keys = list(keys)
    left = plans.groupBy(*keys).agg(F.count("*").alias("__left"))
    right = services.groupBy(*keys).agg(F.count("*").alias("__right"))
    splits = F.least(F.ceil(F.col("__left") * F.col("__right") / pairs_per_task),
                     F.greatest("__left", "__right")).cast("int")
    return (left.join(right, keys).select(*keys, splits.alias("splits"),
                                          (F.col("__left") <= F.col("__right")).alias("repeat_plans"))
            .where("splits > 1"))


def join_plan_benefits(plans: DataFrame, services: DataFrame, match_segment: bool = False,
                       pairs_per_task: int = PAIRS_PER_TASK,
                       sentence_bytes_per_task: int = SENTENCE_BYTES_PER_TASK) -> DataFrame:
    """Inner many-to-many join of plan rows with benefit sentences.

    Every matching pair is a row, so repeated rows multiply.  Without
    ``match_segment`` the benefit's own segment is kept as
    ``service_segment_id``.

    A key with many rows on both sides (the national contract) produces the
    product of its row counts, which no input-size based skew handling sees.
    Each key therefore has a number of splits (:func:`pair_splits`), 1 for most:
    one side's rows are repeated for every split, the other's are dealt over them by
    a hash of the row, so each pair is produced exactly once.  Keys with more than one
    split are few, since each stands for ``pairs_per_task`` rows of the result, and are
    broadcast: neither side is shuffled before the join itself.

    The sentences are the left side, which the join goes through row by row.  A
    sentence, the widest column by far, is then followed by its own copies for all
    plan rows.  The sentences are dealt over enough tasks that those of one task fit the
    dictionary of a Parquet file, which then holds each sentence once, not once for every pair.
    """
    keys = join_keys(match_segment)
    right = services
    if not match_segment:
        right = right.withColumnRenamed("segment_id", "service_segment_id")
    cols = list(plans.columns) + [c for c in right.columns if c not in keys]
    heavy = F.broadcast(pair_splits(plans, right, keys, pairs_per_task))

    def salted(df: DataFrame, repeated) -> DataFrame:
        splits = F.coalesce("splits", F.lit(1))
        own = F.pmod(F.xxhash64(*df.columns), splits.cast("long")).cast("int")
        salts = F.when(repeated, F.sequence(F.lit(0), splits - 1)).otherwise(F.array(own))
        return (df.join(heavy, keys, "left").withColumn("__salt", F.explode(salts))
                .drop("splits", "repeat_plans"))

    size = right.agg(F.sum(F.octet_length("benefit"))).first()[0] or 0
    dealt = salted(right, ~F.col("repeat_plans")).repartition(
        size // sentence_bytes_per_task + 1, *keys, "__salt")
    return (dealt.join(salted(plans, F.col("repeat_plans")), [*keys, "__salt"], "inner")
            .select(*cols))


def plans_with_benefit(plans: DataFrame, matching: DataFrame,
                       match_segment: bool = False) -> DataFrame:
    """Plan rows that have at least one row in ``matching`` (a semi-join).

    ``matching`` is reduced to its distinct join keys first, which is a
    map-side partial aggregation, so the semi-join never multiplies rows.  The
    rebalance lets adaptive execution split a hot key's plan rows.
    """
    keys = join_keys(match_segment)
    return plans.join(matching.select(*keys).distinct().hint("rebalance"), keys, "left_semi")


def max_per_join_key(services: DataFrame, value: str,
                     match_segment: bool = False) -> DataFrame:
    """Largest ``value`` per join key (NULLs ignored; NULL if all are NULL)."""
    keys = join_keys(match_segment)
    return services.groupBy(*keys).agg(F.max(value).alias(value))


def join_max_cost(plans: DataFrame, services: DataFrame, value: str,
                  match_segment: bool = False) -> DataFrame:
    """Plan rows, each with the largest ``value`` of its matching sentences.

    Equal to joining every pair and taking the maximum afterwards, since the
    maximum over a plan key's pairs is the maximum over its join keys' maxima,
    but the benefit side shrinks to one row per key before the shuffle.  The
    rebalance lets adaptive execution split a hot key's plan rows.
    """
    keys = join_keys(match_segment)
    reduced = max_per_join_key(services, value, match_segment).hint("rebalance")
    return plans.join(reduced, keys, "inner")


def join_keyword_mentions(texts: DataFrame, keywords: DataFrame, text_col: str = "text",
                          word_col: str = "word") -> DataFrame:
    """One row for each (text row, keyword) where the text contains the keyword.

    Matching is a case-sensitive substring test; several occurrences count
    once and NULL text matches nothing.  The keywords are a list of brand names, so
    they are read first and become a constant array in the plan.  Each row keeps the
    words it contains (``filter`` then ``explode``): no join, no shuffle, one pass
    over the texts.
    """
    words = keywords.select(word_col).where(F.col(word_col) != "")
    listed = [r[0] for r in words.collect()]
    candidates = texts.where(F.col(text_col).isNotNull())
    if not listed:
        return candidates.withColumn(word_col, F.lit(None).cast("string")).limit(0)
    wanted = F.array(*[F.lit(w) for w in listed])
    found = F.filter(wanted, lambda w: F.col(text_col).contains(w))
    return candidates.select("*", F.explode(found).alias(word_col))


def contains_any(column: str, words: Sequence[str]):
    """True when ``column`` contains any of ``words`` (case-sensitive)."""
    cond = F.lit(False)
    for w in words:
        cond = cond | F.col(column).contains(w)
    return F.coalesce(cond, F.lit(False))
