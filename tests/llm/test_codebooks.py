"""Vector codes against a plain Python version that compares every part with every entry."""
from collections import Counter

import numpy as np
import pytest

from feedlake.llm import codebooks
from feedlake.llm.totals import with_total


def plain_version(rows, parts, entries, rounds):
    """{row: (code, error)} and the codebooks, with whole numbers throughout."""
    vectors = {i: [int(np.floor(4096 * float(np.float32(x)))) for x in v] for i, (_, v, _) in enumerate(rows) if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in vectors.items()}
    firsts = sorted(cut, key=lambda i: rows[i][0])[:entries]
    books = [[cut[i][p] for i in firsts] for p in range(parts)]
    far = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    nearest = lambda x, book: min(range(len(book)), key=lambda e: (far(x, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            at = {}
            for c in cut.values():
                at.setdefault(nearest(c[p], book), []).append(c[p])
            books[p] = [tuple(sum(x) // len(at[e]) for x in zip(*at[e])) if e in at else book[e] for e in range(len(book))]
    codes = {i: [nearest(x, book) for x, book in zip(c, books)] for i, c in cut.items()}
    return {i: (bytes(code), sum(far(x, book[e]) for x, book, e in zip(cut[i], books, code))) for i, code in codes.items()}, books


@pytest.mark.parametrize("grid", [None, 0.002])
def test_codes_equal_the_plain_version(spark, grid):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(centre, 0.03, (60, 12)) for centre in rng.normal(0, 0.2, (8, 12))])
    if grid:  # many ties
        vectors = np.round(vectors / 0.05) * grid
    rows = [(int(i), v.tolist(), int(i) % 3) for i, v in zip(rng.permutation(len(vectors)) + 10, vectors)]
    rows += [(1, None, 1), (2, [None] + [0.0] * 11, 1), (3, [float("nan")] * 12, None), (4, [float("-inf")] * 12, None), (900, [0.5] * 12, None), (901, [0.5] * 12, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    found, books = codebooks.compress(table, parts=4, entries=10, rounds=6)
    want, plain_books = plain_version(rows, 4, 10, 6)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == {rows[i][0]: x for i, x in want.items()}
    assert books.tolist() == [[list(e) for e in book] for book in plain_books]


def test_bounds_spare_comparisons():
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.normal(c, 20, (500, 8)) for c in rng.normal(0, 1000, (16, 8))]).astype(np.int32)
    book = vectors[::500].astype(np.int64)[None]
    state = {c: np.zeros((len(vectors), 1), kind) for c, kind in codebooks._STATE.items()}
    assert codebooks.assign(vectors, state, [book], 0) == len(vectors)
    assert codebooks.assign(vectors, state, [book, book + 3, book + 1], 0) < len(vectors) / 100
    assert (state["entry"][:, 0] == codebooks.distances(vectors[:, None], book[0] + 1).argmin(1)).all()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert codebooks.compress(spark.createDataFrame([], schema))[0].count() == 0
    twice = [(7, [1.0] * 8, None), (7, [1.0] * 8, None), (None, [2.0] * 8, 1)]
    found, books = codebooks.compress(spark.createDataFrame(twice, schema))
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in found.collect()) == [("7", bytes(8), 0)] * 2 + [("None", b"\1" * 8, 0)] and books.shape == (8, 2, 1)


def test_group_totals_with_large_and_null_groups(spark):
    rows = [(None if i % 3 == 0 else i if i % 3 == 1 else -1, i) for i in range(5000)]
    want = Counter()
    for k, v in rows:
        want[k] += v
    found = with_total(spark.createDataFrame(rows, "k int, v int"), "k", "v", "total").collect()
    assert sorted((r.v, r.k, r.total) for r in found) == sorted((v, k, want[k]) for k, v in rows)
