"""Short codes for vectors: each vector is cut into parts, and each part is named by the nearest entry of a codebook.

Codebooks are refined in rounds: every part goes to its nearest entry, then each entry moves to its parts' mean. Most
parts keep their entry from one round to the next, and bounds show which: a part's distance to its own entry is at most,
and to every other at least, a value measured in an earlier round, give or take how far the entries have moved since.
All codebooks are kept, and each bound remembers its round, so that this is the true distance between the entry then and
now, which is shorter than all its steps added up. Only parts whose bounds meet are compared with the whole codebook.

All values are whole numbers and all comparisons exact, so any order of rows gives the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.steps import StoredSteps

LARGEST = 1 << 24  # of a scaled component; squared distances then fit into 64 bits

_STATE = {"entry": np.uint8, "above": np.int32, "below": np.int32, "above_round": np.uint8, "below_round": np.uint8}


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    """The rows of a binary column of equally many numbers each, as one writable array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).copy()


def _binary(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows, each with its own entry or with every one of a codebook."""
    return ((vectors.astype(np.int64) - entries) ** 2).sum(-1)


def assign(vectors: np.ndarray, state: dict[str, np.ndarray], history: list[np.ndarray], part: int) -> int:
    """Move every row's `part` to the nearest entry of the last codebook; return how many were compared with all.

    `history`: codebooks of all rounds so far (parts x entries x width). `state` holds each row's entry, the bounds and
    their rounds, and is updated. Of entries at one distance, the first wins.
    """
    now, book = len(history) - 1, history[-1][part]
    own, above, below = (state[c][:, part] for c in ("entry", "above", "below"))
    if now == 0:
        open_rows = np.arange(len(vectors))
    else:
        moved = np.sqrt(np.array([distances(h[part], book) for h in history]))  # rounds x entries
        others = np.where(np.eye(len(book), dtype=bool), 0, moved[:, None, :]).max(2)  # the farthest move but an entry's own
        most = above + moved[state["above_round"][:, part], own]
        least = below - others[state["below_round"][:, part], own]
        margin = 1e-6 * (1 + most)  # more than rounding can add
        open_rows = np.flatnonzero(most + margin >= least)
        # Often the distance to the own entry, measured anew, settles it.
        exact = np.sqrt(distances(vectors[open_rows], book[own[open_rows]]))
        above[open_rows], state["above_round"][open_rows, part] = np.ceil(exact), now
        open_rows = open_rows[exact + margin[open_rows] >= least[open_rows]]
    if len(open_rows):
        found = distances(vectors[open_rows, None, :], book)
        nearest = found.argmin(1)
        every = np.arange(len(open_rows))
        own[open_rows], above[open_rows] = nearest, np.ceil(np.sqrt(found[every, nearest]))
        found[every, nearest] = np.iinfo(np.int64).max
        below[open_rows] = np.minimum(np.floor(np.sqrt(found.min(1))), np.iinfo(np.int32).max)
        state["above_round"][open_rows, part] = state["below_round"][open_rows, part] = now
    return len(open_rows)


def _scaled(rows: DataFrame, parts: int, scale: int) -> DataFrame:
    """The rows with a usable vector, as whole numbers in a binary column."""
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            column = batch.column("embedding")
            sizes = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
            if len(sizes) > 1 or not sizes[0] or sizes[0] % parts:
                raise ValueError(f"vectors must have one length that {parts} divides; found {sizes}")
            values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            if np.abs(values).max() > LARGEST:
                raise ValueError(f"components times {scale} must not exceed {LARGEST}")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), _binary(values.astype(np.int32).reshape(len(batch), -1))], ["vec_id", "label", "vector"])

    kept = rows.select("vec_id", "label", "embedding").where(finite)
    return kept.mapInArrow(run, kept.select("vec_id", "label", F.lit(b"").alias("vector")).schema)


def _assigned(rows: DataFrame, history: list[np.ndarray]) -> DataFrame:
    schema = rows.select("vec_id", "label", "vector", *(F.lit(b"").alias(c) for c in _STATE)).schema
    parts = len(history[0])
    books = rows.sparkSession.sparkContext.broadcast(history)  # rounds x parts x entries

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = _numbers(batch.column("vector"), np.int32).reshape(len(batch), parts, -1)
            if "entry" in batch.schema.names:
                state = {c: _numbers(batch.column(c), kind) for c, kind in _STATE.items()}
            else:
                state = {c: np.zeros((len(batch), parts), kind) for c, kind in _STATE.items()}
            for part in range(parts):
                assign(vectors[:, part], state, books.value, part)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("vec_id", "label", "vector")), *map(_binary, state.values())], ["vec_id", "label", "vector", *_STATE])

    return rows.mapInArrow(run, schema)


def _moved(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = book.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in filter(len, batches):
            vectors = _numbers(batch.column("vector"), np.int32).reshape(len(batch), parts, width)
            place = _numbers(batch.column("entry"), np.uint8) + np.arange(parts) * entries
            np.add.at(sums, place, vectors)
            counts += np.bincount(place.ravel(), minlength=len(counts))
        used = np.repeat(np.flatnonzero(counts), width)
        at = np.tile(np.arange(width), len(used) // width)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(at), pa.array(sums[used, at]), pa.array(counts[used])], ["place", "at", "total", "n"])

    totals = rows.select("vector", "entry").mapInArrow(run, "place long, at long, total long, n long").groupBy("place", "at").agg(F.sum("total"), F.sum("n"))
    moved = book.reshape(-1, width).copy()
    for place, at, total, n in totals.collect():  # one row for each number of the codebooks
        moved[place, at] = total // n
    return moved.reshape(book.shape)


def compress(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes for every row of `rows(vec_id, embedding, label)`, and the codebooks (parts x entries x numbers in a part).

    The codes: `(vec_id, label, code, error)`, with each part's entry as one byte of `code` and the squared distances to
    them summed in `error`, in units of 1 / `scale`. Each component is multiplied by `scale` and rounded down first.
    The vectors of the `entries` smallest ids, each id counted once, are the first codebooks; with fewer ids they are
    smaller. Rows are left out if their vector is null or holds null or non-finite components. Null ids come last.
    Repeated rows each count. Vectors of unequal length, or with components too large to square, are an error.
    """
    if not (1 <= entries <= 256 and 0 <= rounds <= 255):
        raise ValueError("at most 256 entries and 255 rounds")
    steps = StoredSteps(rows.sparkSession, "codebooks")
    vectors = steps.store(_scaled(rows, parts, scale))
    first = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(F.col("vec_id").asc_nulls_last()).limit(entries).collect()
    if not first:
        return vectors.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    seeds = np.array([np.frombuffer(r.vector, np.int32) for r in first], np.int64)
    history = [seeds.reshape(len(seeds), parts, -1).transpose(1, 0, 2)]
    for _ in range(rounds):
        vectors = steps.store(_assigned(vectors, history))
        history.append(_moved(vectors, history[-1]))
    return steps.store(_with_errors(_assigned(vectors, history), history[-1])), history[-1]


def _with_errors(rows: DataFrame, book: np.ndarray) -> DataFrame:
    books = rows.sparkSession.sparkContext.broadcast(book)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors, entry = _numbers(batch.column("vector"), np.int32), _numbers(batch.column("entry"), np.uint8)
            own = books.value[np.arange(len(book)), entry]
            error = distances(vectors.reshape(own.shape), own).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), batch.column("entry"), pa.array(error)], ["vec_id", "label", "code", "error"])

    return rows.mapInArrow(run, rows.select("vec_id", "label", F.col("entry").alias("code"), F.lit(0).cast("long").alias("error")).schema)
