"""A class-based word model that scores how usual a text is.

Every word belongs to a class.  The probability of a word is that of its class after
the class before it, times its share of the class.  Classes are found by exchange
clustering: words move between classes as long as neighbouring classes then tell
more about each other.

1. The most frequent words, and groups of words with the same last letters, are clustered first, one by one,
   which gives good classes to begin with.
2. All *common* words are then exchanged in rounds.  A round moves a group of them at once: Spark sums how
   often each stands before and after each class, and it takes the best one.
3. Every other word that occurs often enough takes the class that fits its neighbours best.  These words are as many as the
   collection has, so they stay in a distributed table.  Rarer ones take the class of their last letters.

In front of another word, an uncommon word counts by its last letters, so texts can be scored without
knowing the classes of all their words at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import COUNTS, counter_rows, packed, stored, summed, text_groups, unpacked
from .words import Words, blocks, mix, split_words

CLASSES = 64
#: Groups of words with the same last letters.
ENDINGS = 384
#: Words with at least this share of all tokens are common.  There are at most 2**18 of them, and they are broadcast.
COMMON_SHARE = 2.0 ** -18
#: An uncommon word gets a class of its own from this count on.
LEAST_COUNT = 5
#: Types that are clustered one by one: the end of a text, endings and the most frequent words.
_FIRST_TYPES = 1024
#: Common words that one round moves at most.
_MOVED = 1 << 15
_SWEEPS, _ROUNDS = 12, 4
#: Texts are scored in blocks of this many bytes, and their types are counted in runs of that many.
_SCORED_BYTES, _RUN_BYTES = 1 << 20, 4 << 20


def _endings(words: Words) -> np.ndarray:
    """The group of endings of each word."""
    last = words.data[words.end - 1].astype(np.uint64)
    before = np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0).astype(np.uint64)
    return (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = split_words(block.column("text"), lower=True)
        hashes, first, times = np.unique(words.hashes(), return_index=True, return_counts=True)
        endings = _endings(words)[first]
        for k in range(0, len(hashes), 50_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[k:k + 50_000]) for x in (hashes.view(np.int64), endings, times.astype(np.int64))],
                names=["word", "ending", "n"])


def _share(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1e-300))


def exchange_gains(after: np.ndarray, before: np.ndarray, itself: np.ndarray, own: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """What the mutual information of neighbouring classes gains if each word stood in each class instead of none.

    ``after`` and ``before`` have a row for each word, with how often each class follows and precedes it; ``itself`` is how
    often it follows itself and ``own`` the class it is in.  ``joint`` counts neighbouring classes, the words included.
    """
    gains = np.empty_like(after, dtype=np.float64)
    for w in range(len(after)):
        k, repeats = own[w], itself[w]
        a, b = after[w].astype(np.float64), before[w].astype(np.float64)
        a[k] -= repeats
        b[k] -= repeats
        rest = joint.copy()
        rest[k] -= a
        rest[:, k] -= b
        rest[k, k] -= repeats
        known = _share(rest)
        rows, columns = _share(rest + a) - known, _share(rest + b[:, None]) - known
        corner = _share(rest.diagonal() + a + b + repeats) - known.diagonal()
        size, total = b.sum() + repeats, rest.sum(0)
        gains[w] = (rows.sum(1) + columns.sum(0) - rows.diagonal() - columns.diagonal() + corner
                    - 2 * (_share(total + size) - _share(total)))
    gains[:, 0] = -np.inf  # the end of a text is alone in its class
    return gains


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = _SWEEPS) -> np.ndarray:
    """The class of each type, from how often type ``j`` follows type ``i``.

    Type 0, the end of a text, keeps class 0 to itself.  The others start dealt out by frequency; each in
    turn moves to the class where the mutual information of neighbouring classes is largest.
    """
    pairs = pairs.astype(np.float64)
    size = pairs.sum(0)
    order = np.argsort(-size, kind="stable")
    order = order[(order != 0) & (size[order] > 0)]
    of = np.ones(len(pairs), np.int64)
    of[order] = np.arange(len(order)) % (classes - 1) + 1
    of[0] = 0
    members = np.zeros((len(pairs), classes))
    members[np.arange(len(pairs)), of] = 1
    joint = members.T @ pairs @ members
    for _ in range(sweeps):
        moved = 0
        for w in order:
            own, itself = of[w], pairs[w, w]
            after, before = np.bincount(of, pairs[w], classes), np.bincount(of, pairs[:, w], classes)
            gain = exchange_gains(after[None], before[None], np.array([itself]), np.array([own]), joint)[0]
            best = int(np.argmax(gain))
            if gain[best] <= gain[own] + 1e-9:
                continue
            after[own] -= itself
            before[own] -= itself
            for k, sign in ((own, -1), (best, 1)):
                joint[k] += sign * after
                joint[:, k] += sign * before
                joint[k, k] += sign * itself
            of[w] = best
            moved += 1
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """What a task needs to score texts, apart from the table of uncommon words.

    Types are the end of a text, the groups of endings, and the common words in the order of their hashes.
    """

    common: np.ndarray
    common_count: np.ndarray
    tokens: int = 0
    vocabulary: int = 0
    ends: int = 0
    of: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))  # class of each type
    follow: np.ndarray | None = None  # log10 probability of a class after another
    spread: np.ndarray | None = None  # log10 of what a word's count is divided by, in each class

    def types(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The type of each word."""
        kinds = _endings(words) + 1
        if len(self.common):
            place = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
            kinds = np.where(self.common[place] == hashes, place + ENDINGS + 1, kinds)
        return kinds


def _encoded(model):
    """Texts as types, one row for each, with the hashes of uncommon words beside them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.column("text"), lower=True)
            hashes = words.hashes()
            kinds = model.value.types(words, hashes)
            uncommon = kinds <= ENDINGS
            cuts = np.concatenate([[0], np.cumsum(uncommon)])[words.first]
            kinds = np.insert(kinds, words.first[1:], 0).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [packed(kinds, words.first + np.arange(len(words.first))), packed(hashes[uncommon], cuts)], names=["types", "rare"])

    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Types and uncommon words of several whole texts at a time."""
    for batch in batches:
        types, rare = batch.column("types"), batch.column("rare")
        ends = np.cumsum(pc.binary_length(types).to_numpy(), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            to = max(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _RUN_BYTES, "right")), at + 1)
            yield unpacked(types.slice(at, to - at), np.uint32).astype(np.int64), unpacked(rare.slice(at, to - at), np.uint64)
            at = to


def _pairs(kinds: np.ndarray, n: int) -> np.ndarray:
    """How often each of ``n`` kinds follows each other one; a text begins after an end."""
    return np.bincount(np.concatenate([[0], kinds[:-1]]) * n + kinds, minlength=n * n)


def _first_classes(encoded: DataFrame, model: ClassModel, endings: np.ndarray) -> np.ndarray:
    """Classes of all types; common words beyond the most frequent ones start in the class of their ending."""
    stands_for = np.concatenate([np.arange(ENDINGS + 1), endings + 1])
    top = np.argsort(-model.common_count, kind="stable")[:_FIRST_TYPES - ENDINGS - 1]
    stands_for[top + ENDINGS + 1] = np.arange(len(top)) + ENDINGS + 1

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_FIRST_TYPES ** 2, np.int64)
        for types, _ in _runs(batches):
            total += _pairs(stands_for[types], _FIRST_TYPES)
        yield counter_rows(total)

    pairs = summed(encoded.mapInArrow(tally, COUNTS))
    pairs = pairs if len(pairs) else np.zeros(_FIRST_TYPES ** 2, np.int64)
    return exchange_clusters(pairs.reshape(_FIRST_TYPES, _FIRST_TYPES))[stands_for]


def exchange_round(encoded: DataFrame, of: np.ndarray, group: int, groups: int) -> np.ndarray:
    """The best class of every type whose number leaves ``group`` when divided by ``groups``, all others staying put."""
    own = of[group::groups]
    joint_size, n = CLASSES * CLASSES, len(own)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joint, itself = np.zeros(joint_size, np.int64), np.zeros(n, np.int64)
        after, before = np.zeros(n * CLASSES, np.int64), np.zeros(n * CLASSES, np.int64)
        for types, _ in _runs(batches):
            kinds = of[types]
            joint += _pairs(kinds, CLASSES)
            previous = np.concatenate([[0], types[:-1]])
            at = np.flatnonzero(types % groups == group)
            before += np.bincount(types[at] // groups * CLASSES + of[previous[at]], minlength=len(before))
            at = np.flatnonzero(previous % groups == group)
            after += np.bincount(previous[at] // groups * CLASSES + kinds[at], minlength=len(after))
            at = at[types[at] == previous[at]]
            itself += np.bincount(types[at] // groups, minlength=n)
        yield counter_rows(np.concatenate([joint, itself, after, before]))

    def choose(total: np.ndarray) -> np.ndarray:
        joint, itself, after, before = np.split(total, np.cumsum([joint_size, n, n * CLASSES])) if len(total) > 1 else [total] * 4
        if len(total) == 1:  # only the kind of result is asked for
            return np.zeros(1, np.int64)
        gains = exchange_gains(after.reshape(n, -1), before.reshape(n, -1), itself, own, joint.reshape(CLASSES, -1).astype(np.float64))
        best = gains.argmax(1)
        here = np.arange(n)
        return np.where(gains[here, best] > gains[here, own] + 1e-9, best, own)

    chosen = summed(encoded.mapInArrow(tally, COUNTS), choose)
    chosen = chosen.copy() if len(chosen) else own.copy()
    if group == 0:
        chosen[0] = 0
    return chosen


def _deal_uncommon(of: np.ndarray, parts: int):
    """Uncommon words with the classes before and after them and that of their ending, dealt by word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for types, rare in _runs(batches):
            at = np.flatnonzero((types > 0) & (types <= ENDINGS))
            kinds = of[types]
            before = np.where(at > 0, kinds[at - 1], 0)
            places = np.stack([before, kinds[at + 1], kinds[at]], 1).astype(np.uint8)  # a text ends with type 0
            part = (mix(rare) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            own, cuts = np.unique(part[order], return_index=True)
            cuts = np.append(cuts, len(part))
            yield pa.RecordBatch.from_arrays([pa.array(own), packed(rare[order], cuts), packed(places[order], cuts)],
                                             names=["part", "words", "places"])

    return run


def _settle_uncommon(joint: np.ndarray):
    """Counts and classes of uncommon words, and, without a word, how often each class follows each other one there."""
    total = joint.sum(0) + CLASSES
    fits = np.log((joint + 1) / np.outer(total, total))
    fits[:, 0] = fits[0, 0]

    def run(table: pa.Table) -> pa.Table:
        words, places = unpacked(table["words"], np.uint64), unpacked(table["places"], np.uint8).reshape(-1, 3)
        order = np.argsort(words, kind="stable")
        words, places = words[order], places[order]
        first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        n = np.diff(np.append(first, len(words)))
        best = places[first, 2].astype(np.int64)
        often = np.flatnonzero(n >= LEAST_COUNT)
        for k in range(0, len(often), 4096):
            some = often[k:k + 4096]
            which = np.repeat(np.arange(len(some)), n[some])
            at = np.repeat(first[some] - np.cumsum(n[some]) + n[some], n[some]) + np.arange(n[some].sum())
            size = (len(some), CLASSES)
            before = np.bincount(which * CLASSES + places[at, 0], minlength=size[0] * size[1]).reshape(size)
            after = np.bincount(which * CLASSES + places[at, 1], minlength=size[0] * size[1]).reshape(size)
            score = before @ fits + after @ fits.T
            score[:, 0] = -np.inf
            best[some] = score.argmax(1)
        pairs = np.bincount(places[:, 0].astype(np.int64) * CLASSES + np.repeat(best, n), minlength=CLASSES * CLASSES)
        seen = np.flatnonzero(pairs)
        return pa.table({"word": pa.concat_arrays([pa.array(words[first].view(np.int64)), pa.nulls(len(seen), pa.int64())]),
                         "class": np.concatenate([best, seen]), "n": np.concatenate([n, pairs[seen]])})

    return run


def train_class_model(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learns from the column ``text``.  Returns the model and the table of uncommon words (word, class, n)."""
    spark = texts.sparkSession
    texts = texts.select(F.col("text").cast("string").alias("text"))
    counts = stored(texts.mapInArrow(_word_counts, "word long, ending long, n long")
                    .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    ends = texts.count()
    whole = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    tokens, vocabulary = (whole["n"] or 0) + ends, whole["words"] + (ends > 0)
    common = counts.where(F.col("n") >= COMMON_SHARE * tokens).toPandas().sort_values("word", key=lambda c: c.astype("uint64"))
    model = ClassModel(common["word"].to_numpy().astype(np.uint64), common["n"].to_numpy(np.int64), tokens, vocabulary, ends)
    encoded = stored(texts.mapInArrow(_encoded(spark.sparkContext.broadcast(model)), "types binary, rare binary"), "word-types")

    of = _first_classes(encoded, model, common["ending"].to_numpy(np.int64))
    groups = max(2, -(-len(of) // _MOVED))
    for _ in range(_ROUNDS):
        for group in range(groups):
            of[group::groups] = exchange_round(encoded, of, group, groups)
    model.of = of

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros(2 * CLASSES * CLASSES, np.int64)
        for types, _ in _runs(batches):
            kinds, before = of[types], np.concatenate([[0], of[types[:-1]]])
            for k, at in enumerate((slice(None), (types == 0) | (types > ENDINGS))):
                both[k * CLASSES ** 2:(k + 1) * CLASSES ** 2] += np.bincount(before[at] * CLASSES + kinds[at], minlength=CLASSES ** 2)
        yield counter_rows(both)

    both = summed(encoded.mapInArrow(tally, COUNTS))
    every, joint = (both if len(both) else np.zeros(2 * CLASSES ** 2)).reshape(2, CLASSES, CLASSES).astype(np.float64)
    parts = 4 * text_groups(texts)
    uncommon = stored(encoded.mapInArrow(_deal_uncommon(of, parts), "part long, words binary, places binary")
                      .groupBy("part").applyInArrow(_settle_uncommon(every), "word long, class long, n long"), "word-classes")
    for row in uncommon.where("word IS NULL").groupBy("class").agg(F.sum("n").alias("n")).collect():
        joint[divmod(row["class"], CLASSES)] += row["n"]
    uncommon = uncommon.where("word IS NOT NULL")
    distinct = np.bincount(of[ENDINGS + 1:], minlength=CLASSES).astype(np.float64)
    for row in uncommon.groupBy("class").agg(F.count("*").alias("n")).collect():
        distinct[row["class"]] += row["n"]
    usual = (joint.sum(0) + 1) / (joint.sum() + CLASSES)
    model.follow = np.log10((joint + 20 * usual) / (joint.sum(1, keepdims=True) + 20))
    # One more for each known word, and one for all words never seen; the end of a text is alone in its class.
    spread = joint.sum(0) + distinct + 1
    model.spread = np.log10(spread)
    return model, uncommon


def _scored(shared):
    """Scores of texts without their uncommon words, which are listed beside them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for block in blocks(batches, most=_SCORED_BYTES):
            words = split_words(block.column("text"), lower=True)
            hashes, first = words.hashes(), words.first
            types = model.types(words, hashes)
            closed = np.insert(types, first[1:], 0)
            kinds = model.of[closed]
            before = np.concatenate([[0], kinds[:-1]])
            here = (closed == 0) | (closed > ENDINGS)
            steps = np.where(here, model.follow[before, kinds] - model.spread[kinds], 0.0)
            seen = types > ENDINGS
            logs = np.zeros(len(types))
            logs[seen] = np.log10(model.common_count[types[seen] - ENDINGS - 1] + 1.0)
            edges = first + np.arange(len(first))
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[at]) for x, at in ((steps, edges), (logs, first), (seen, first))]
            cuts = np.concatenate([[0], np.cumsum(~seen)])[first]
            rare = pa.StructArray.from_arrays([pa.array(hashes[~seen].view(np.int64)), pa.array(before[~here]), pa.array(kinds[~here])],
                                              names=["word", "before", "ending"])
            yield pa.RecordBatch.from_arrays(
                [block.column("ids"), pa.array(words.counts + 1), pa.array(sums[0]), pa.array(sums[1] + np.log10(model.ends + 1.0)),
                 pa.array(sums[2].astype(np.int64) + (model.ends > 0)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rare)],
                names=["ids", "n_tokens", "steps", "logs", "known", "rare"])

    return run


def score_texts(docs: DataFrame, model: ClassModel, uncommon: DataFrame, id_columns: list[str]) -> DataFrame:
    """Adds scores to ``id_columns`` for every row.

    ``n_tokens`` counts words and one end, ``n_known`` those seen in training.  ``base_score`` is the log10
    probability of the text by smoothed word frequency alone, ``score`` that by the class model; ``train_tokens`` is
    the number of tokens learned from.  Null and empty texts consist of their end.  A model learned
    from no text still gives finite scores.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    texts = docs.select(F.struct(*id_columns).alias("ids"), F.col("text").cast("string").alias("text"))

    schema = (f"ids {texts.schema['ids'].dataType.simpleString()}, n_tokens long, steps double, logs double, known long, "
              "rare array<struct<word: bigint, before: bigint, ending: bigint>>")
    scored = stored(texts.mapInArrow(_scored(shared), schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    steps = model.follow - model.spread
    table = spark.createDataFrame([(a, b, float(steps[a, b])) for a in range(CLASSES) for b in range(CLASSES)],
                                  "before long, class long, step double")
    words = (scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
             .join(uncommon.hint("rebalance"), "word", "left")
             .select("row", "before", F.coalesce("class", "ending").alias("class"), "n")
             .join(F.broadcast(table), ["before", "class"]))
    more = words.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_logs"), F.count("n").alias("more_known"),
                                    F.sum("step").alias("more_steps"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "ids.*", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(model.tokens + model.vocabulary + 1))).alias("base_score"),
        (logs + F.col("steps") + F.coalesce("more_steps", F.lit(0.0))).alias("score"))
