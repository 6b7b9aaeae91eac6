"""Vector codes against a plain product quantiser in Python integers."""

import math

import numpy as np
import pytest

from planlens.llm.codes import Gnat, compress_vectors


@pytest.mark.parametrize("spread", [2, 100, 2**27])
def test_tree_finds_the_nearest_entry_with_ties_to_the_lowest(spread):
    rng = np.random.default_rng(0)
    for n in (1, 4, 5, 16, 70):
        entries = rng.integers(-spread, spread + 1, (n, 4))
        queries = np.concatenate([rng.integers(-spread, spread + 1, (200, 4)), entries])
        squares = ((queries[:, None] - entries) ** 2).sum(2)
        best, found = Gnat(entries, np.arange(n)).nearest(queries)
        assert (best == squares.argmin(1)).all() and (found == squares.min(1)).all()


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (id, integer vector) rows."""
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v in rows]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            of = [nearest(c[p], books[p])[1] for c in cut]
            books[p] = [[sum(c[p][i] for c, o in zip(cut, of) if o == k) // of.count(k) for i in range(width)] if k in of else entry
                        for k, entry in enumerate(books[p])]
    final = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return {row[0]: ("".join(f"{k:02x}" for _, k in own), sum(d for d, _ in own)) for row, own in zip(rows, final)}, books


def test_codes_match_a_plain_quantiser(spark):
    rng = np.random.default_rng(1)
    vectors = [np.float32(v).tolist() for v in rng.normal(0, 0.2, (120, 6))]
    vectors[50:60] = [vectors[3]] * 10
    rows = [(k, v, "mine") for k, v in enumerate(vectors)]
    odd = [(-1, None, ""), (-2, [0.1, None, 0.2, 0.1, 0.1, 0.1], ""), (-3, [math.nan] * 6, ""), (-4, [math.inf] * 6, ""), (-5, [], ""),
           (500, [0.5] * 3, "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code string").repartition(5)
    coded, books = compress_vectors(df, parts=3, entries=5, rounds=4)
    whole = [(k, [math.floor(4096 * x) for x in v]) for k, v in enumerate(vectors)]
    expected, plain_books = plain_codes(whole, 3, 5, 4)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == expected
    assert books.tolist() == plain_books
    few, books = compress_vectors(df.where("vec_id BETWEEN 0 AND 2"), parts=3, entries=5)
    assert {r["error"] for r in few.collect()} == {0} and books.shape == (3, 3, 2)
    assert compress_vectors(df.where("vec_id < 0"))[0].count() == 0
