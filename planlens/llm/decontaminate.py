"""Finds benchmark passages in documents by a prefix-filtered set join.

A document is compared with windows of consecutive item words.  A window can only
occur where all its words do, so looking for its rarest word is enough: the words
are ordered by how often they occur in the documents, and each window is indexed
under its first word in that order.  Where the word stands in a document, the
window's length and the word's place in it leave one position, and the words there
are compared exactly.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import ROW, stored, with_row_key

#: At most so many item windows are broadcast, some 200 bytes each.
BROADCAST_WINDOWS = 50_000
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def item_words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and all characters beyond ASCII; null has none."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), _LOWER.upper() + _SEPARATORS, _LOWER + " " * len(_SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def _covered(spans: Column) -> Column:
    """The number of words in any of the (start, end) spans."""
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.sort_array(spans), zero,
        lambda sofar, span: F.struct(
            (sofar["n"] + F.greatest(span["end"] - F.greatest(sofar["reach"], span["start"]), F.lit(0))).alias("n"),
            F.greatest(sofar["reach"], span["end"]).alias("reach")),
        lambda sofar: sofar["n"])


def _rarest_words(texts: DataFrame, windows: DataFrame, small: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each window with its rarest word and the place of that word in it."""
    places = windows.select("item", "window", F.posexplode("window").alias("place", "word"))
    vocabulary = places.select("word").distinct()
    frequency = (texts.select(F.explode("words").alias("word")).join(small(vocabulary), "word")
                 .groupBy("word").agg(F.count("*").alias("times")))
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "word", "place")).alias("rarest")
    return stored(places.join(frequency, "word", "left").groupBy("item", "window").agg(rarest)
                  .select("item", "window", "rarest.word", "rarest.place"), "item-windows")


def _surroundings(texts: DataFrame, indexed: DataFrame, reach: int) -> DataFrame:
    """The words within ``reach`` of each place where a window's rarest word stands.

    Only places and single words are compared with the index; texts then meet the places that are left.
    """
    wanted = indexed.select(F.col("word").alias("term")).distinct().hint("rebalance")
    places = (texts.select(ROW, F.posexplode("words").alias("at", "term")).join(wanted, "term", "left_semi")
              .groupBy(ROW).agg(F.collect_set(F.struct("at", "term")).alias("places")))
    before = F.least(F.col("at"), F.lit(reach))
    return (texts.select(ROW, "words").join(places, ROW).select(ROW, "words", F.explode("places").alias("found")).select(ROW, "words", "found.*")
            .select(ROW, F.slice("words", F.col("at") - before + 1, before + reach + 1).alias("words"), before.alias("at"),
                    "term", (F.col("at") - before).alias("offset")))


def _occurrences(texts: DataFrame, windows: DataFrame, reach: int) -> DataFrame:
    """Where windows (item, words) occur in texts (row key, words): row key, start, end, item.

    Few windows are broadcast to the texts.  With more of them, the words around possible places travel to the windows.
    """
    if windows.count() <= BROADCAST_WINDOWS:
        indexed = F.broadcast(_rarest_words(texts, windows, F.broadcast))
        terms = texts.select(ROW, "words", F.posexplode("words").alias("at", "term"), F.lit(0).alias("offset"))
    else:
        indexed = _rarest_words(texts, windows, lambda table: table.hint("rebalance")).hint("rebalance")
        terms = _surroundings(texts, indexed, reach)
    start, length = F.col("at") - F.col("place"), F.size("window")
    found = (start >= 0) & (start + length <= F.size("words")) & (
        F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
    begin = F.col("offset") + start
    return (terms.join(indexed, (F.col("term") == F.col("word")) & found)
            .select(ROW, begin.alias("start"), (begin + length).alias("end"), "item"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5,
                      id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """How much of each document stands in a benchmark.

    An item occurs in a document if any ``window`` consecutive words of it do; a shorter item must occur
    whole.  Returns the row key, the id, ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (sorted
    ids, as text, of the items that occur) and ``contaminated`` (``n_hit`` is at least ``percent`` of ``n_words``,
    and not 0) for every row.

    Null and empty texts have no words and are clean; items without words occur nowhere.  An item without an
    id still marks words and is left out of ``items``.  Repeated rows each get their result.  However many
    items there are, the documents are read equally often.
    """
    texts = with_row_key(docs.select(F.col(id_column), F.col("text").cast("string").alias("text")), id_column, "text")
    texts = texts.select(id_column, ROW, item_words(F.col("text")).alias("words"))
    wanted = (items.select(F.col(item_column).cast("string").alias("item"), item_words(F.col("text")).alias("words"))
              .where(F.size("words") > 0))
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = stored(wanted.select("item", length.alias("length"), "words", F.explode(starts).alias("from"))
                     .select("item", F.slice("words", F.col("from"), F.col("length")).alias("window")).distinct(), "benchmark")
    found = _occurrences(texts, windows, window - 1)
    hits = found.groupBy(ROW).agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long")
    return (texts.select(id_column, ROW, F.size("words").cast("long").alias("n_words")).join(hits, ROW, "left")
            .select(ROW, id_column, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))
