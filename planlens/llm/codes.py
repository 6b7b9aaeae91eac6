"""Compresses vectors to short codes: product quantisation in integers.

Components are turned into integers, and vectors are cut into parts.  Each part has a codebook of
entries; a part is replaced by the number of its nearest entry.  Codebooks are learned in
rounds: all parts are assigned to their nearest entries, then each entry moves to the middle of its parts.

The nearest entry is found with a GNAT, a tree over the entries of a codebook.  A node has some entries as
split points; every other entry belongs to the nearest of them.  The node stores, for each split point and each
child, the range of distances between them.  A child is passed over if, by the triangle inequality, none
of its entries can be as near as the best one so far.  Ranges and distances are rounded so that a
child with an equally near entry is always visited; entries themselves are compared by exact integer distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import stored

#: Split points of a tree node; a node with no more entries than that has no children.
_FANOUT = 4
#: Components are held within this range, so that squared distances fit in 64 bits.
_MOST = 1 << 27


def _squares(queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row for each query."""
    return np.stack([((queries - e) ** 2).sum(1) for e in entries], 1)


def _root(squares: np.ndarray, up: bool) -> np.ndarray:
    """A bound of the square root, at or beyond it."""
    return np.nextafter(np.sqrt(squares.astype(np.float64) * (1 + 1e-15 if up else 1 - 1e-15)), np.inf if up else -np.inf)


@dataclass
class Gnat:
    """A tree over the ``entries`` with the given ``numbers``."""

    entries: np.ndarray
    numbers: np.ndarray
    splits: np.ndarray = field(init=False)  # positions of the split points
    children: list[Gnat | None] = field(init=False, default_factory=list)
    low: np.ndarray = field(init=False)
    high: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        n = len(self.entries)
        self.splits = np.arange(min(n, _FANOUT))
        if n <= _FANOUT:
            return
        # Each further split point is the entry farthest from those before it.
        chosen = [0]
        nearest = _squares(self.entries, self.entries[:1])[:, 0]
        while len(chosen) < _FANOUT:
            chosen.append(int(np.argmax(nearest)))
            nearest = np.minimum(nearest, _squares(self.entries, self.entries[chosen[-1:]])[:, 0])
        self.splits = np.unique(chosen)
        squares = _squares(self.entries, self.entries[self.splits])
        rest = np.setdiff1d(np.arange(n), self.splits)
        owner = squares[rest].argmin(1)
        self.low = np.zeros((len(self.splits), len(self.splits)))
        self.high = np.zeros_like(self.low)
        for child in range(len(self.splits)):
            own = rest[owner == child]
            self.children.append(Gnat(self.entries[own], self.numbers[own]) if len(own) else None)
            if len(own):
                self.low[:, child] = _root(squares[own].min(0), up=False)
                self.high[:, child] = _root(squares[own].max(0), up=True)

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each query's nearest entry, the lowest of equally near ones, and the squared distance."""
        best = np.full(len(queries), -1, np.int64)
        squares = np.full(len(queries), np.iinfo(np.int64).max)
        self._visit(queries, np.arange(len(queries)), best, squares)
        return best, squares

    def _visit(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, squares: np.ndarray) -> None:
        found = _squares(queries[rows], self.entries[self.splits])
        for column, number in enumerate(self.numbers[self.splits]):
            nearer = (found[:, column] < squares[rows]) | ((found[:, column] == squares[rows]) & (number < best[rows]))
            best[rows[nearer]], squares[rows[nearer]] = number, found[nearer, column]
        near, far = _root(found, up=False), _root(found, up=True)
        for child, tree in enumerate(self.children):
            if tree is not None:
                reach = _root(squares[rows], up=True)[:, None]
                open_ = ((near - reach <= self.high[:, child]) & (far + reach >= self.low[:, child])).all(1)
                if open_.any():
                    tree._visit(queries, rows[open_], best, squares)


def integer_vectors(vectors: DataFrame, parts: int, scale: int, vector_column: str) -> DataFrame:
    """Rows whose vector can be coded, with the vector as integers: ``floor(scale * x)``.

    Left out are vectors that are null, hold null or non-finite components, or can't be cut into equal parts.
    """
    x = F.col(vector_column)
    whole = F.transform(x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(_MOST)), F.lit(-_MOST)).cast("int"))
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & (F.size(x) > 0) & (F.size(x) % parts == 0)
    return vectors.where(F.coalesce(fine, F.lit(False))).withColumn(vector_column, whole)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _assigned(codebooks: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its number, the values there, and each value's nearest entry and squared distance."""
    width = codebooks.shape[2]
    for part, entries in enumerate(codebooks):
        own = vectors[:, part * width:(part + 1) * width]
        yield part, own, *Gnat(entries, np.arange(len(entries))).nearest(own)


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> np.ndarray:
    """Codebooks (part, entry, component) for integer vectors of one length.

    They start as the parts of the ``entries`` vectors with the smallest ids.  In each round, all vectors are assigned;
    an entry becomes the mean of its parts, rounded down, and stays where it is if it has none.  Only
    the sums of each entry come to the driver.
    """
    first = vectors.orderBy(id_column, vector_column).limit(entries).select(vector_column).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def sums(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            books = shared.value
            total = np.zeros((books.shape[0], books.shape[1], books.shape[2] + 1), np.int64)  # the last place counts
            for batch in batches:
                for part, own, nearest, _ in _assigned(books, _matrix(batch.column(0))):
                    np.add.at(total[part], nearest, np.concatenate([own, np.ones((len(own), 1), np.int64)], 1))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

        rows = vectors.select(vector_column).mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
        total = np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64)
        for place, value in rows:
            total[place] = value
        total = total.reshape(books.shape[0], books.shape[1], -1)
        n = total[:, :, -1:]
        books = np.where(n > 0, total[:, :, :-1] // np.maximum(n, 1), books)
    return books


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector_column: str = "embedding") -> DataFrame:
    """Adds ``code``, two hex digits for each part, and ``error``, the sum of the squared distances to the entries."""
    names = [c for c in vectors.columns if c not in ("code", "error")]
    vectors = vectors.select(*[F.col(f"`{c}`") for c in names])
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = [], np.zeros(batch.num_rows, np.int64)
            for _, _, nearest, squares in _assigned(shared.value, _matrix(batch.column(vector_column))):
                codes.append(nearest.astype(np.uint8))
                error += squares
            text = [row.tobytes().hex() for row in np.stack(codes, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text), pa.array(error)], names=[*names, "code", "error"])

    return vectors.mapInArrow(run, vectors.withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema)


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Learns codebooks from all vectors and codes them.  Returns the coded rows and the codebooks.

    All columns stay, with the vector as integers; ``code`` and ``error`` are added, and replace columns of those
    names.  Rows whose vector is null, empty, or holds null or non-finite components are left out, and so are vectors
    of another length than the one with the smallest id.  Components beyond ``2**27`` after scaling count as that.
    Repeated rows and ids are coded like any others.  With fewer than ``entries`` vectors, codebooks have one entry for each.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so there are at most 256 entries")
    whole = stored(integer_vectors(vectors, parts, scale, vector_column), "integer-vectors")
    first = whole.orderBy(id_column, vector_column).select(F.size(vector_column)).first()
    whole = whole.where(F.size(vector_column) == (first[0] if first else 0))
    books = learn_codebooks(whole, parts, entries, rounds, id_column, vector_column)
    return encode_vectors(whole, books, vector_column), books
