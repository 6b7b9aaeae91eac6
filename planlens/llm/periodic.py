"""Finds stretches of words that repeat with a fixed period, such as looping generated text.

A run is a stretch whose words equal those ``period`` words before, for at least four periods,
and that can't be extended.  Runs are found with a suffix automaton:

1. The automaton of a stretch of words holds all its substrings.  Its suffix links form a tree, in
   which the path from a prefix to the root stands for all endings of that prefix.
2. The words are then appended once more, one by one.  Each node remembers where its substring
   ended last.  Appending a word recolours the path of the new prefix; a link-cut tree keeps
   stretches of one colour together, so that only few of them are touched for each word.
3. A stretch of colour whose substrings are at least as long as the distance between the previous and the
   new end is a square: the same words twice in a row.  Squares are extended to runs.

Most text never repeats like that.  A word is left out beforehand if no run can contain it, because
too few windows around it have come before within reach.  Everything else goes through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import blocks, mix, split_words, window_hashes

#: Words in the longest window that is looked up to leave out words that no run contains.
_WINDOW = 4


def _previous(keys: np.ndarray) -> np.ndarray:
    """How far back each entry occurred last; a very large number if never."""
    order = np.argsort(keys, kind="stable")
    back = np.full(len(keys), 2**62, np.int64)
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]]) + 1
    back[order[again]] = order[again] - order[again - 1]
    return back


def _stretches(mask: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each unbroken row of at least ``least`` marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    begin, end = edges[::2], edges[1::2]
    long = end - begin >= least
    return begin[long], end[long]


def suspects(hashes: np.ndarray, first: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Parts of texts, as (text, begin, end) in words, that together contain every run.

    Within a run, each window that starts after the first period has occurred one period before.  Periods are looked
    at by powers of two.
    """
    counts = np.diff(first)
    if not len(hashes) or counts.max() < least_words:
        return []
    text_of = np.repeat(np.arange(len(counts)), counts)
    keys = mix(hashes + mix(text_of.astype(np.uint64)))  # the same word in two texts has two keys
    back = {}
    begins, ends = [], []
    reach = 1
    while reach < 2 * (counts.max() // least_periods + 1):
        shortest = reach // 2 + 1  # the shortest period that this reach is for
        width = min(1 << (shortest.bit_length() - 1), _WINDOW)
        if width not in back:
            back[width] = _previous(window_hashes(keys, width))
        least = max(least_words, least_periods * shortest) - shortest - width + 1
        begin, end = _stretches(back[width] <= reach, least)
        begins.append(np.maximum(begin - reach, first[text_of[begin]]) if len(begin) else begin)
        ends.append(end + width - 1)
        reach *= 2
    begin, end = np.concatenate(begins), np.concatenate(ends)
    change = np.bincount(begin, minlength=len(keys) + 1) - np.bincount(end, minlength=len(keys) + 1)
    at = np.cumsum(change)[:-1] > 0
    # Parts that touch at the border of two texts are told apart.
    border = np.zeros(len(keys) + 1, bool)
    border[first] = True
    starts = at & (border[:-1] | ~np.concatenate([[False], at[:-1]]))
    stops = at & (border[1:] | ~np.concatenate([at[1:], [False]]))
    return [(int(text_of[a]), int(a), int(b) + 1) for a, b in zip(np.flatnonzero(starts), np.flatnonzero(stops), strict=True)]


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: longest substring and link of each state, and the state of each prefix."""
    longest, link, prefixes = [0], [-1], []
    # Most states have one way on; it is kept apart from the rare others.
    word_on, next_on, more_on = [-1], [0], [None]
    last = 0

    def follow(state: int, word: int) -> int:
        if word_on[state] == word:
            return next_on[state]
        more = more_on[state]
        return more.get(word, -1) if more else -1

    def lead(state: int, word: int, to: int) -> None:
        if word_on[state] in (-1, word):
            word_on[state], next_on[state] = word, to
        elif more_on[state] is None:
            more_on[state] = {word: to}
        else:
            more_on[state][word] = to

    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        word_on.append(-1)
        next_on.append(0)
        more_on.append(None)
        state = last
        while state >= 0 and (known := follow(state, word)) < 0:
            lead(state, word, new)
            state = link[state]
        if state >= 0:
            if longest[known] == longest[state] + 1:
                link[new] = known
            else:
                copy = len(longest)
                longest.append(longest[state] + 1)
                link.append(link[known])
                word_on.append(word_on[known])
                next_on.append(next_on[known])
                more_on.append(dict(more_on[known]) if more_on[known] else None)
                link[known] = link[new] = copy
                while state >= 0 and follow(state, word) == known:
                    lead(state, word, copy)
                    state = link[state]
        last = new
        prefixes.append(new)
    return longest, link, prefixes


def _squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """(end, period) of squares, among them one in each period of every run after its third."""
    longest, above, prefixes = _automaton(words)
    n = len(longest)
    # Each path of one colour is a splay tree, ordered by depth; its root holds the colour.  The link of
    # a root is that of the highest node of the path.
    left, right, colour = [-1] * n, [-1] * n, [-1] * n

    def splay(x: int) -> None:
        while True:
            p = above[x]
            if p < 0 or (left[p] != x and right[p] != x):
                return
            g = above[p]
            if g >= 0 and (left[g] == p or right[g] == p):
                turn(p if (left[g] == p) == (left[p] == x) else x)
            turn(x)

    def turn(x: int) -> None:
        p = above[x]
        g = above[p]
        if left[p] == x:
            inner = left[p] = right[x]
            right[x] = p
        else:
            inner = right[p] = left[x]
            left[x] = p
        if inner >= 0:
            above[inner] = p
        above[p], above[x] = x, g
        if g >= 0 and left[g] == p:
            left[g] = x
        elif g >= 0 and right[g] == p:
            right[g] = x
        else:
            colour[x] = colour[p]

    for end, node in enumerate(prefixes):
        below, x = -1, node
        while x >= 0:
            splay(x)
            before = colour[x]
            if before >= 0 and longest[x] >= end - before:
                yield end, end - before
            cut = right[x]
            if cut >= 0:
                colour[cut] = before
            right[x] = below
            below, x = x, above[x]
        colour[below] = end


def runs_of(words: list[int], least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), in order; the period is the smallest that a stretch has."""
    known: dict[int, int] = {}  # where the last stretch of each period ends
    found: dict[tuple[int, int], int] = {}
    for at, period in _squares(words):
        if at < known.get(period, 0):
            continue
        end = at + 1
        while end < len(words) and words[end] == words[end - period]:
            end += 1
        start = at - period
        while start > 0 and words[start - 1] == words[start - 1 + period]:
            start -= 1
        known[period] = end
        if end - start >= max(least_words, least_periods * period):
            found[start, end] = min(period, found.get((start, end), period))
    return [(start, end - start, period) for (start, end), period in sorted(found.items())]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """Finds periodic runs of words in ``text``, and what is left when each keeps its first period alone.

    A run has at least ``least_words`` words and ``least_periods`` periods.  Returns all columns, and ``runs``
    (start, length and smallest period in words, ordered by start, then period) and ``collapsed`` (the kept words joined by
    single spaces), which replace columns of those names.

    Null and empty texts have no runs, and nothing is left of them but an empty text.  Runs may overlap; a word
    goes if any of them repeats it.  Every text is treated on its own, so repeated rows and ids change nothing.
    """
    names = [c for c in docs.columns if c not in ("runs", "collapsed")]
    docs = docs.select(*[F.col(f"`{c}`") for c in names]).withColumn("text", F.col("text").cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.column("text"))
            hashes = words.hashes()
            gone = np.zeros(len(hashes) + 1, np.int64)
            runs: list[list[dict]] = [[] for _ in range(block.num_rows)]
            for text, begin, end in suspects(hashes, words.first, least_words, least_periods):
                kinds = np.unique(hashes[begin:end], return_inverse=True)[1].tolist()
                offset = begin - int(words.first[text])
                for start, length, period in runs_of(kinds, least_words, least_periods):
                    runs[text].append({"start": offset + start, "length": length, "period": period})
                    gone[begin + start + period] += 1
                    gone[begin + start + length] -= 1
            kept = np.cumsum(gone)[:-1] == 0
            left = []
            for text, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                own = words.data[words.start[a]:words.end[b - 1]].tobytes().split() if b > a else []
                if runs[text]:
                    own = [own[k] for k in np.flatnonzero(kept[a:b])]
                left.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(runs, _RUNS), pa.array(left, pa.string())],
                                             names=[*names, "runs", "collapsed"])

    schema = docs.select("*", F.expr("CAST(NULL AS array<struct<start:bigint,length:bigint,period:bigint>>)").alias("runs"),
                         F.lit("").alias("collapsed")).schema
    return docs.mapInArrow(run, schema)
