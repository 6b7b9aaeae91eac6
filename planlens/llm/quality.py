"""Quality rules for documents and for the hosts they come from, as DataFrame operations.

A document fails by itself if it is too short or repeats itself.  A host is judged
by how many of its documents fail or look like junk: many symbols, repeated lines, or
words of unusual length.  Hosts with few documents say little, so each
rate is drawn towards the usual one by a beta prior fitted to all hosts; a host whose
adjusted rate is above the limit loses its other documents too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import stored

_SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _repeated_places(triples: Column) -> Column:
    """Places of the three-word windows that occur more than once, from sorted (hash, place) pairs."""
    again = F.filter(triples, lambda x, i: (x["hash"] == F.get(triples, i - 1)["hash"]) | (x["hash"] == F.get(triples, i + 1)["hash"]))
    return F.sort_array(F.transform(again, lambda x: x["place"]))


def _covered_words(places: Column) -> Column:
    """The number of words in the three-word windows at the given places."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(
        places, zero,
        lambda sofar, at: F.struct((sofar["n"] + at + 3 - F.greatest(sofar["reach"], at)).alias("n"), (at + 3).alias("reach")),
        lambda sofar: sofar["n"])


def text_measures(docs: DataFrame) -> DataFrame:
    """Adds word, character, symbol, line and repetition counts of ``text``; a null text counts as empty.

    Repeated words are those in three-word windows found twice or more in the text, the first time included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(F.translate(text, _SPACES, " " * len(_SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACES, "") != "")
    kept = docs.columns
    measured = docs.select(
        "*", words.alias("_words"), lines.alias("_lines"),
        F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    kept = [*kept, "_n_lines"]
    triples = F.transform(
        F.col("_words"),
        lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("place")))
    measured = measured.select(
        *docs.columns, F.size("_lines").alias("_n_lines"), "word_chars", "n_symbols", F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.slice(triples, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))).alias("_triples"))
    return (measured.select(*kept, *counts, _repeated_places(F.col("_triples")).alias("_places"))
            .select(*kept, *counts, _covered_words(F.col("_places")).cast("long").alias("n_repeat_words")))


def looks_like_junk(max_symbols: int = 10, max_repeated_lines: int = 30, word_length: tuple[int, int] = (3, 10)) -> Column:
    """Whether measured texts have too many symbols or repeated lines (in percent), or words of unusual mean length.

    Long words don't count in texts of mostly three-byte letters, as some of those scripts have no spaces.
    """
    shortest, longest = word_length
    spaced = 2 * F.octet_length("text") < 5 * F.length("text")
    return ((100 * F.col("n_symbols") > max_symbols * F.col("word_chars"))
            | (100 * F.col("n_dup_lines") > max_repeated_lines * F.col("_n_lines"))
            | (F.col("word_chars") < shortest * F.col("n_words"))
            | (F.coalesce(spaced, F.lit(False)) & (F.col("word_chars") > longest * F.col("n_words"))))


def host_rates(judged: DataFrame, host_column: str = "source") -> DataFrame:
    """Each host's documents, failures and adjusted failure rate.

    The prior has the mean and the spread of the hosts' own rates.  Where these do not differ more than chance
    allows, it counts as much as all documents of a usual host.
    """
    hosts = stored(judged.groupBy(F.col(host_column).alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("documents")
    usual = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg("documents").alias("size")).first()
    mean, spread, size = usual["mean"] or 0.0, usual["spread"] or 0.0, usual["size"] or 1.0
    weight = mean * (1 - mean) / spread - 1 if spread > 0 else size
    weight = min(max(weight, 1.0), max(size, 1.0))
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def judge_quality(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source", min_words: int = 50,
                  max_repeated: int = 50, max_host_rate: float = 0.5) -> DataFrame:
    """Measures, own failure and final verdict of every document.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent of them repeated.
    ``kept``: not failed, and the host's adjusted failure rate is at most ``max_host_rate``.  That rate also
    counts documents that look like junk.

    A null text counts as empty and fails.  Documents without a host are judged as one host.  Repeated rows
    count each time.
    """
    measured = text_measures(docs.select(F.col(id_column), F.col(host_column).alias("host"), F.col("text").cast("string").alias("text")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = stored(measured.withColumn("base_failed", failed).withColumn("_junk", looks_like_junk()).drop("text", "_n_lines"), "measures")
    unfit = judged.select("host", (F.col("base_failed") | F.col("_junk")).alias("base_failed"))
    bad = host_rates(unfit, "host").where(F.col("failure_rate") > max_host_rate).select(F.col("host").alias("bad_host"), F.lit(True).alias("bad"))
    return (judged.join(stored(bad, "bad-hosts"), F.col("host").eqNullSafe(F.col("bad_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.col("bad").isNull()).drop("host", "bad_host", "bad", "_junk"))
