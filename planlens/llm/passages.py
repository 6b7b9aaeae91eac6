"""Finds and removes long passages that occur more than once in a collection.

A passage is a window of ``width`` consecutive words.  Equal windows are equal
beginnings of two suffixes, so they end below the same internal node of a suffix tree,
``width`` words deep.  The tree is built in parts, each small enough for the memory of a task.

1. Every window has an anchor, the lowest-ranked short word run inside it.  Equal
   windows have equal anchors, so neighbouring suffixes travel in bundles, one for
   each anchor, and only suffixes with the same anchor as their prefix can share a deep node.
2. The suffixes below each prefix are counted first.  Where they are more than a group should
   hold, the prefix is doubled, again and again if needed, up to the whole window.
3. Only the places of bundles are compared at first.  A prefix with a single bundle can't have a deep
   node, so the words of most texts stay where they are.
4. The other bundles travel with their words, dealt by prefix into groups.  Each group builds its subtrees
   from the root down, and drops suffixes as soon as they stand alone.  Those left at a depth of
   ``width`` words are the repeats, and neighbouring ones join into maximal repeats.

Bundles that repeat inside one block of texts are recognised there, and one of
them travels on.  A passage in a third of all documents thus costs its group one
bundle for each block of texts, not one for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import ROW, packed, text_groups, unpacked, with_row_key
from .words import Words, blocks, mix, split_words, window_hashes, windows_inside

#: Words in the prefix by which suffixes are grouped.
PREFIX_WORDS = 5
#: Prefixes with more windows than this are lengthened; a group has some sixteen times as many.
PREFIX_WINDOWS = 1 << 18
_PLACES = "part long, known boolean, prefix binary, row binary, start binary, size binary"
_SHARED = f"{ROW} long, start int, size int, prefix long"
_BUNDLES = "part long, known boolean, prefix binary, row binary, start binary, size binary, words binary"
_SPANS = f"{ROW} long, start int, length int"
#: Neighbouring bundles overlap, so that a word travels about three times; so many more groups hold them.
_OVERLAP = 3


def lowest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of each run of ``reach`` neighbouring values."""
    have = 1
    while have < reach:
        step = min(have, reach - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


@dataclass
class _Bundles:
    """The bundles of a block of texts: ``size`` neighbouring windows from word ``at`` on, below ``prefix``."""

    words: Words
    windows: np.ndarray
    at: np.ndarray
    size: np.ndarray
    prefix: np.ndarray

    def content(self) -> np.ndarray:
        """A hash of all windows of each bundle."""
        totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.windows), dtype=np.uint64)])
        return totals[self.at + self.size] - totals[self.at]


def _levels(width: int) -> list[int]:
    """Words in a prefix, from the shortest to the whole window."""
    words, out = min(PREFIX_WORDS, width), []
    while words < width:
        out.append(words)
        words *= 2
    return [*out, width]


def _bundled(texts: pa.Array, width: int, frequent: list[np.ndarray]) -> _Bundles | None:
    """All windows of a block below their prefixes.  ``frequent`` has the prefixes of each level that are too frequent."""
    words = split_words(texts)
    inside = windows_inside(words.counts, width)
    if not inside.any():
        return None
    hashes = words.hashes()
    windows = window_hashes(hashes, width)
    prefix, anchor = np.zeros(len(windows), np.uint64), np.full(len(windows), -1)
    left = np.ones(len(windows), bool)  # windows whose prefix is still too frequent
    for level, length in enumerate(_levels(width)[:len(frequent) + 1]):
        runs = window_hashes(hashes, length)
        lowest = lowest_in_reach(runs, width - length + 1)
        first = runs[:len(windows)] == lowest  # the anchor stands first in the window
        # Windows between two such places share an anchor.
        stands = np.cumsum(np.concatenate([[0], first[:-1] | (lowest[1:] != lowest[:-1])]))
        prefix[left], anchor[left] = lowest[left], stands[left] * len(_levels(width)) + level
        if level < len(frequent):
            left &= np.isin(lowest, frequent[level])
            if not left.any():
                break
    text_of = words.text_of_word()[:len(windows)]
    begins = inside.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | (text_of[1:] != text_of[:-1]) | ~inside[:-1]
    at = np.flatnonzero(begins)
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(inside)])
    return _Bundles(words, windows, at, np.diff(np.append(sums[at], sums[-1])), prefix[at])


def frequent_prefixes(docs: DataFrame, width: int, most: int = PREFIX_WINDOWS) -> list[np.ndarray]:
    """For each length of a prefix, those below which more than ``most`` windows would travel.

    Each length is counted only if shorter ones leave too many windows.
    """
    frequent: list[np.ndarray] = []
    while len(frequent) < len(_levels(width)) - 1:
        def run(batches: Iterator[pa.RecordBatch], frequent=tuple(frequent)) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                found = _bundled(block.column("text"), width, list(frequent))
                if found is not None:
                    _, first = np.unique(found.content(), return_index=True)
                    prefix, which = np.unique(found.prefix[first], return_inverse=True)
                    n = np.bincount(which, found.size[first]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(prefix.view(np.int64)), pa.array(n)], names=["prefix", "n"])

        rows = (docs.select("text").mapInArrow(run, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
                .where(F.col("n") > most).select("prefix").collect())
        if not rows:
            break
        frequent.append(np.array([r["prefix"] for r in rows], np.int64).view(np.uint64))
    return frequent


def _stretches(at: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of all stretches, one stretch after another."""
    return np.repeat(at - np.cumsum(length) + length, length) + np.arange(length.sum())


def _dealt(found: _Bundles, keys: pa.Array, groups: int, hashes: np.ndarray | None = None, tail: int = 0) -> Iterator[pa.RecordBatch]:
    """One row for each group, with all its bundles of a block.

    Bundles that repeat in the block are told as known, and one of them is dealt by its prefix.  With ``hashes``, it takes
    its words along, ``tail`` more than it has windows.
    """
    text_of = found.words.text_of_word()[found.at]
    columns = {"prefix": found.prefix, "row": keys.to_numpy(zero_copy_only=False)[text_of].astype(np.int64),
               "start": (found.at - found.words.first[text_of]).astype(np.int32), "size": found.size.astype(np.int32)}
    _, first, which, times = np.unique(found.content(), return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    part = mix(found.prefix[first]) % np.uint64(groups)
    order = np.argsort(part, kind="stable")
    for known, parts, chosen in ((True, np.full(len(again), columns["row"][0] % groups), again), (False, part[order], first[order])):
        if not len(chosen):
            continue
        parts, cuts = np.unique(parts, return_index=True)
        cuts = np.append(cuts, len(chosen))
        made = {"part": pa.array(parts.astype(np.int64)), "known": pa.array(np.full(len(parts), known))}
        made |= {name: packed(values[chosen], cuts) for name, values in columns.items()}
        if hashes is not None:
            length = np.zeros(len(chosen), np.int64) if known else found.size[chosen] + tail
            made["words"] = packed(hashes[_stretches(found.at[chosen], length)], np.concatenate([[0], np.cumsum(length)])[cuts])
        yield pa.RecordBatch.from_pydict(made)


def _places(width: int, groups: int, frequent: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = _bundled(block.column("text"), width, frequent)
            if found is not None:
                yield from _dealt(found, block.column(ROW), groups)

    return run


def _opened(table: pa.Table, known: bool) -> dict[str, np.ndarray]:
    """The columns of the bundles that are known to repeat, or of the others."""
    table = table.filter(pc.equal(table["known"], known))
    kinds = {"row": np.int64, "start": np.int32, "size": np.int32, "prefix": np.uint64, "words": np.uint64}
    return {name: unpacked(table[name], kind) for name, kind in kinds.items() if name in table.column_names}


def _shared(table: pa.Table) -> pa.Table:
    """The bundles whose prefix has others, and those known to repeat."""
    known, others = _opened(table, True), _opened(table, False)
    _, which, times = np.unique(others["prefix"], return_inverse=True, return_counts=True)
    both = {name: np.concatenate([known[name], others[name][times[which] > 1]]) for name in known}
    return pa.table({ROW: both["row"], "start": both["start"], "size": both["size"], "prefix": both["prefix"].view(np.int64)})


def _with_words(width: int, groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, listed = split_words(block.column("text")), block.column("_spans")
            hashes, spans = words.hashes(), listed.flatten()
            start, size, prefix = (spans.field(name).to_numpy(zero_copy_only=False) for name in ("start", "size", "prefix"))
            at = np.repeat(words.first[:-1], pc.list_value_length(listed).to_numpy(zero_copy_only=False)) + start
            found = _Bundles(words, window_hashes(hashes, width), at, size.astype(np.int64), prefix.view(np.uint64))
            yield from _dealt(found, block.column(ROW), groups, hashes, width - 1)

    return run


def deep_suffixes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes that share their first ``depth`` words with another one.

    ``suffixes`` are positions in ``words`` with ``depth`` words or more behind them.  Their suffix tree is built from the root
    down.  The suffixes below a node stand side by side; they are sorted only where the node branches, and one that
    stands alone is a leaf and needs no further words.
    """
    first = np.zeros(min(len(suffixes), 1), np.int64)  # where each node's suffixes begin
    for level in range(depth):
        if not len(suffixes):
            break
        node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(suffixes))))
        word = words[suffixes + level]
        differs = word != word[first][node]
        if not differs.any():
            continue
        branches = np.zeros(len(first), bool)
        branches[node[differs]] = True
        inside = np.flatnonzero(branches[node])
        order = inside[np.lexsort((word[inside], node[inside]))]
        suffixes, word = suffixes.copy(), word.copy()
        suffixes[inside], word[inside] = suffixes[order], word[order]
        begins = np.ones(len(suffixes) + 1, bool)
        begins[1:-1] = (node[1:] != node[:-1]) | (branches[node[1:]] & (word[1:] != word[:-1]))
        inner = ~(begins[:-1] & begins[1:])
        suffixes, first = suffixes[inner], np.flatnonzero(begins[:-1][inner])
    return suffixes if len(suffixes) > 1 else suffixes[:0]


def _repeats(width: int):
    def run(table: pa.Table) -> pa.Table:
        known, others = _opened(table, True), _opened(table, False)
        words, sizes = others["words"], others["size"].astype(np.int64)
        first = np.cumsum(sizes + width - 1) - sizes - width + 1
        repeated = np.zeros(len(words) + 1, bool)  # a bundle's last words begin no suffix, so bundles stay apart
        repeated[deep_suffixes(words, _stretches(first, sizes), width)] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated])))
        at, to = edges[::2], edges[1::2]
        own = np.searchsorted(first, at, "right") - 1
        return pa.table({
            ROW: np.concatenate([known["row"], others["row"][own]]),
            "start": np.concatenate([known["start"], others["start"][own] + (at - first[own])]).astype(np.int32),
            "length": np.concatenate([known["size"] + width - 1, to - at + width - 1]).astype(np.int32)})

    return run


def dealt_bundles(docs: DataFrame, width: int, groups: int, most: int = PREFIX_WINDOWS) -> DataFrame:
    """The suffixes that may repeat, with their words, dealt so that equal windows meet in a group.

    No prefix brings a group more than ``most`` suffixes.
    """
    places = docs.select(ROW, "text").mapInArrow(_places(width, groups, frequent_prefixes(docs, width, most)), _PLACES)
    shared = (places.groupBy("part").applyInArrow(_shared, _SHARED).groupBy(ROW)
              .agg(F.collect_set(F.struct("start", "size", "prefix")).alias("_spans")))
    # All columns stay, so that a later join of the same table by row key can use the same shuffle.
    return docs.join(shared, ROW).mapInArrow(_with_words(width, groups * _OVERLAP), _BUNDLES)


def repeated_spans(docs: DataFrame, width: int = 35, most: int = PREFIX_WINDOWS) -> DataFrame:
    """Word spans covered by windows of ``width`` words that start more than once in the collection.

    ``docs`` needs ``text`` and the row key.  Returns the row key, the first word
    and the number of words; spans of one text may overlap.
    """
    return dealt_bundles(docs, width, text_groups(docs), most).groupBy("part").applyInArrow(_repeats(width), _SPANS)


def _cut(joined: bool, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = split_words(block.column("text"))
            spans = block.column("_spans").flatten()
            counts = pc.list_value_length(block.column("_spans")).fill_null(0).to_numpy(zero_copy_only=False)
            begin = np.repeat(words.first[:-1], counts) + spans.field("start").to_numpy(zero_copy_only=False)
            stop = np.minimum(begin + spans.field("length").to_numpy(zero_copy_only=False), np.repeat(words.first[1:], counts))
            change = np.bincount(begin, minlength=len(words.start) + 1) - np.bincount(stop, minlength=len(words.start) + 1)
            gone = np.cumsum(change)[:-1] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            source, offsets = block.column("text"), words.first
            texts = []
            for d in range(block.num_rows):
                a, b = offsets[d], offsets[d + 1]
                if not joined and not removed[d]:
                    texts.append(source[d].as_py())
                    continue
                data = words.data[words.start[a]:words.end[b - 1]].tobytes() if b > a else b""
                if joined and not removed[d]:
                    texts.append(b" ".join(data.split()).decode())
                    continue
                kept = ~gone[a:b]
                edge = np.flatnonzero(np.diff(np.concatenate([[0], kept, [0]])))
                origin, runs = (words.start[a] if b > a else 0), []
                for i, j in zip(edge[::2] + a, edge[1::2] + a, strict=True):
                    runs.append(data[words.start[i] - origin:words.end[j - 1] - origin])
                texts.append(b" ".join(b" ".join(r.split()) if joined else r for r in runs).decode())
            made = {"text": pa.array(texts, pa.string()), "n_words": pa.array(words.counts.astype(np.int64)),
                    "n_removed": pa.array(removed.astype(np.int64))}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else block.column(c) for c in names], names=names)

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 35, id_column: str = "doc_id",
                             joined: bool = False) -> DataFrame:
    """Takes every word out of ``text`` that a repeated window of ``width`` words covers.

    Every occurrence goes, the first included.  Windows are judged on the texts as
    given.  Returns all columns, and ``n_words`` (before) and ``n_removed``, which replace
    columns of those names.  With ``joined`` the kept words are joined by
    single spaces; without it, texts keep their white space between kept words, and
    texts that lose nothing stay exactly as they are.

    A null text has no words and stays null, or becomes empty with ``joined``.  Texts shorter than
    ``width`` keep all their words.  Rows repeated in the table count as repeats of
    each other.  Ids may be null or repeated.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed", ROW)]
    keyed = with_row_key(docs.select(*[F.col(f"`{c}`") for c in columns]).withColumn("text", F.col("text").cast("string")), id_column, "text")
    spans = (repeated_spans(keyed, width).groupBy(ROW)
             .agg(F.collect_set(F.struct("start", "length")).alias("_spans")))
    added = {"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}
    schema = keyed.drop(ROW).withColumns(added).schema
    return keyed.join(spans, ROW, "left").drop(ROW).mapInArrow(_cut(joined, schema.names), schema)
