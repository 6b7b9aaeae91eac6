"""Packs documents into training sequences of a fixed length, wasting as little as possible.

Lengths are whole numbers up to the sequence length, so a packing is a list of
patterns, each a few lengths that share a sequence and the number of sequences that
use it.  The plan is made from the count of pieces of each length alone and costs the
same for a thousand documents or a trillion; Spark then hands each piece its place.

The plan first reduces the instance by dominance: a long piece and its partner are
fixed for good when no other choice for that sequence could save space.  Best-fit
decreasing packs the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rows import stored
from .tokens import WordEncoder
from .words import blocks

Pattern = tuple[tuple[int, ...], int]


def fix_dominating_sets(counts: np.ndarray) -> list[Pattern]:
    """Takes lengths out of ``counts`` that some best packing puts together, and returns them as patterns.

    ``counts[s]`` is the number of pieces of length ``s``; the last entry is that of a full
    sequence.  For each length, longest first, the longest partner that fits is compared
    with all other fillings.  If those add up to no more than the partner, they could trade
    places with it in any packing without harm, so the pair dominates them.
    """
    capacity = len(counts) - 1
    fixed: list[Pattern] = []
    size = capacity
    while size > 0:
        if not counts[size]:
            size -= 1
            continue
        room = capacity - size
        counts[size] -= 1  # the piece itself is no partner
        fitting = np.flatnonzero(counts[1:room + 1]) + 1
        counts[size] += 1
        if not len(fitting):
            fixed.append(((size,), int(counts[size])))
            counts[size] = 0
            continue
        partner = int(fitting[-1])
        if partner < room and _largest_sum(fitting.tolist(), room) > partner:
            size -= 1  # undecided: left to best fit
            continue
        times = int(counts[size] // 2 if partner == size else min(counts[size], counts[partner]))
        fixed.append(((size, partner), times))
        counts[size] -= times
        counts[partner] -= times
    return fixed


def _largest_sum(sizes: list[int], room: int) -> int:
    """The most that two or more pieces of the given lengths can fill of ``room``."""
    mask = (1 << (room + 1)) - 1
    reachable = 1
    for size in sizes:
        step = size
        while step <= room:
            reachable |= (reachable << step) & mask
            step *= 2
    several = 0
    for size in sizes:
        several |= ((reachable & ~1) << size) & mask
    return several.bit_length() - 1


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Packs all remaining lengths, longest first, each into the fullest sequence with room for it."""
    capacity = len(counts) - 1
    open_by_room: dict[int, list[Pattern]] = {}
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            room = min((r for r in open_by_room if r >= size), default=capacity)
            each = room // size
            group = open_by_room.pop(room, None) or [((), left)]
            for k, (pattern, times) in enumerate(group):
                full = min(times, left // each)
                placed = [(each, full)] if full else []
                if full < times and left - full * each:
                    placed.append((left - full * each, 1))
                used = 0
                for pieces, sequences in placed[:2]:
                    open_by_room.setdefault(room - pieces * size, []).append((pattern + (size,) * pieces, sequences))
                    used += sequences
                    left -= pieces * sequences
                if used < times and pattern:
                    open_by_room.setdefault(room, []).append((pattern, times - used))
                if not left:
                    for rest in group[k + 1:]:
                        open_by_room.setdefault(room, []).append(rest)
                    break
        counts[size] = 0
    return [pattern for group in open_by_room.values() for pattern in group]


def sequence_plan(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: rows of (length, first rank, sequence of that rank, step, offset).

    Pieces of one length are ranked from 0.  Rank ``r`` in a row's range stands in sequence
    ``sequence + r - first`` at ``offset``.
    """
    counts = counts.astype(np.int64)
    patterns = fix_dominating_sets(counts) + best_fit(counts)
    rows, sequence, ranks = [], 0, np.zeros(len(counts), np.int64)
    for pattern, times in patterns:
        offset = 0
        for size in pattern:
            rows.append((size, ranks[size], sequence, offset))
            ranks[size] += times
            offset += size
        sequence += times
    rows.sort()
    table = np.array(rows, np.int64).reshape(-1, 4)
    return dict(zip(("length", "first", "sequence", "offset"), table.T, strict=True))


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for block in blocks(batches):
            ids, counts = encoder.encode(block.column("text"))
            closed = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            total = counts + 1
            pieces = -(-total // capacity)
            owner = np.repeat(np.arange(len(total)), pieces)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = total - (pieces - 1) * capacity  # the first piece takes what is over
            start = np.where(number == 0, 0, head[owner] + (number - 1) * capacity)
            length = np.where(number == 0, head[owner], capacity)
            begin = (np.cumsum(total) - total)[owner] + start
            data = memoryview(closed).cast("B")
            sums = [zlib.crc32(data[4 * b:4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
            order = np.argsort(length, kind="stable")
            sizes, first, times = np.unique(length[order], return_index=True, return_counts=True)
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.repeat(first, times) + np.repeat(seen[sizes], times)
            seen[sizes] += times
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(pa.array(owner)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(sums, pa.int64()), pa.array(np.full(len(owner), task)), pa.array(rank)],
                names=["id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024,
                   id_column: str = "doc_id") -> DataFrame:
    """Places every document, closed by ``end_id``, in as few sequences of ``capacity`` tokens as the plan finds.

    Only documents longer than a sequence are cut, into full pieces and a first one with what is
    over.  Returns one row for each piece: the id, ``piece``, ``start`` (its document's tokens before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset``; a sequence is filled from 0 without gaps.

    A null text counts as empty and still takes its end id.  Rows repeated in the table are packed each
    for itself.  An empty table gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    # Stored, because the ranks given in a task must stay what the counts below saw.
    pieces = stored(texts.mapInArrow(_pieces(tokenizer, end_id, capacity),
                    f"id {kind}, piece int, start long, length long, ids_crc32 long, task long, rank long"), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        counts[row["length"]] = row["n"]
    plan = sequence_plan(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan["length"] << 44 | plan["first"]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            row = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(plan["sequence"][row] + rank - plan["first"][row]), pa.array(plan["offset"][row])],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(bases, ["length", "task"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("base")).alias("rank"))
    return ranked.mapInArrow(
        place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    ).withColumnRenamed("id", id_column)
