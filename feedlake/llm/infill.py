"""Fill-in-the-middle texts: a document's middle is moved behind its other parts, so that a model learns to fill gaps.

Whole documents are never put together in memory. Each text is cut into pieces of some thousand units, which carry
their document and their position in the new text. One shuffle brings a document's pieces into one partition, sorted by
that position; a reader then streams them into the new text or into its digest. To restore the original, the same
partitions are sorted again by the position that the marks in the new text give each piece; nothing is shuffled twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_UNITS = 8192  # units in one piece at most

# The mark before each part of a new text, in the order in which the parts stand in the original.
MARKS = {"prefix": b"<P>", "middle": b"<M>", "suffix": b"<S>"}
# The order of the parts in the new text.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True

_ABOUT = {"n_units": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
_ABOUT_SQL = "n_units long, form string, prefix_chars long, middle_chars long"


def unit_starts(text: np.ndarray) -> np.ndarray:
    """Where the units of a UTF-8 text begin: runs of the letters A-Z and a-z, and every other code point."""
    starts = (text & 0xC0) != 0x80
    letter = _LETTER[text]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def choose(doc_id: str, n_units: int, seed: int, plain: int, spm: int) -> tuple[str, int, int]:
    """The form of a document's new text and the units before its middle and up to the middle's end."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    a, b, mixed, order = (int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))
    first, last = sorted((a % (n_units + 1), b % (n_units + 1)))
    return "plain" if mixed % 100 >= 100 - plain else "spm" if order % 100 < spm else "psm", first, last


def _chars(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def rearrange(doc_id: str, text: bytes, seed: int, plain: int, spm: int) -> tuple[tuple, list[bytes]]:
    """What `_ABOUT` names, and the pieces of the new text in order; the first piece of a part begins with its mark."""
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    n = len(starts)
    form, first, last = choose(doc_id, n, seed, plain, spm)
    if not n or any(mark in text for mark in MARKS.values()):
        form = "plain"

    def pieces(a: int, b: int, mark: bytes) -> list[bytes]:
        cuts = [int(starts[i]) if i < n else len(text) for i in [*range(a, b, PIECE_UNITS), b]]
        found = [text[x:y] for x, y in zip(cuts, cuts[1:])] or [b""]
        return [mark + found[0], *found[1:]]

    if form == "plain":
        return (n, form, None, None), pieces(0, n, b"")
    bounds = {"prefix": (0, first), "middle": (first, last), "suffix": (last, n)}
    x, y = (int(starts[i]) if i < n else len(text) for i in (first, last))
    return (n, form, _chars(data[:x]), _chars(data[x:y])), [p for part in FORMS[form] for p in pieces(*bounds[part], MARKS[part])]


def new_texts_in_pieces(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """The new text of every row of `docs(doc_id, text)` as pieces, each document's in one partition and in order.

    The middle's bounds and the form follow from `seed` and the doc_id alone. `plain`: documents in a hundred that stay
    as they are; empty and null texts, and those that hold a mark, always do. `spm`: of a hundred others, those whose
    suffix comes first. Columns: `doc_id`; `same` and `row`, which tell rows apart, also those with one doc_id; `place`
    (position from 0), `pieces` (of this document), `piece`; `n_units`, `form`, and the code points in `prefix_chars` and
    `middle_chars` (null if plain). A null doc_id counts as an empty one. Other columns are ignored; no rows give no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("same"), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, start = 0, 0
            about, pieces, counts = [], [], []
            for i, (name, text) in enumerate(zip(batch.column("name").to_pylist(), (x.as_py() for x in batch.column("text"))), 1):
                found, cut = rearrange(name, text, seed, plain, spm)
                about.append(found)
                pieces += cut
                counts.append(len(cut))
                size += len(text)
                if size > 16 << 20 or i == len(batch):  # a batch of long texts goes on in parts
                    source = np.repeat(np.arange(start, i), counts)
                    which = pa.array(source - start)
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).take(pa.array(source)) for c in ("doc_id", "same", "row")),
                         pa.array(np.concatenate([np.arange(n) for n in counts]), pa.int32()), pa.array(np.repeat(counts, counts), pa.int32()), pa.array(pieces, pa.binary()),
                         *(pa.array(column, t).take(which) for column, t in zip(zip(*about), _ABOUT.values()))],
                        ["doc_id", "same", "row", "place", "pieces", "piece", *_ABOUT])
                    size, start = 0, i
                    about, pieces, counts = [], [], []

    cut = rows.mapInArrow(run, f"doc_id {kind}, same long, row long, place int, pieces int, piece binary, {_ABOUT_SQL}")
    return cut.repartition("doc_id", "same").sortWithinPartitions("same", "row", "place")


def new_texts(pieces: DataFrame) -> DataFrame:
    """`(doc_id, text, n_units, form, prefix_chars, middle_chars)`: one row for each document of `new_texts_in_pieces`."""
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[bytes] = []
        for batch in batches:
            texts, ends = [], []
            for i, (count, piece) in enumerate(zip(batch.column("pieces").to_pylist(), batch.column("piece"))):
                parts.append(piece.as_py())
                if len(parts) == count:
                    texts.append(b"".join(parts).decode())
                    ends.append(i)
                    parts = []
            last = batch.take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([last.column("doc_id"), pa.array(texts, pa.string()), *(last.column(c) for c in _ABOUT)], ["doc_id", "text", *_ABOUT])

    return pieces.mapInArrow(run, f"doc_id {kind}, text string, {_ABOUT_SQL}")


def digests(pieces: DataFrame) -> DataFrame:
    """`(doc_id, n_units, form, prefix_chars, middle_chars, output_sha256, restored_sha256)` of each document.

    The first digest is of the new text, the second of the original as the new text and its form give it back.
    """
    kind = pieces.schema["doc_id"].dataType.simpleString()
    original = {mark: number for number, mark in enumerate(MARKS.values())}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest each new text; take the marks off and number the pieces by their places in the original."""
        digest, part = hashlib.sha256(), 0
        for batch in batches:
            places, bodies, done = [], [], []
            for place, count, form, piece in zip(*(batch.column(c).to_pylist() for c in ("place", "pieces", "form", "piece"))):
                digest.update(piece)
                if form == "plain":
                    part = 0
                elif piece[:3] in original:
                    part, piece = original[piece[:3]], piece[3:]
                places.append(part << 32 | place)
                bodies.append(piece)
                done.append(digest.hexdigest() if place == count - 1 else None)
                if place == count - 1:
                    digest = hashlib.sha256()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "same", "row")), pa.array(places, pa.int64()), batch.column("pieces"), pa.array(bodies, pa.binary()),
                 *(batch.column(c) for c in _ABOUT), pa.array(done, pa.string())],
                ["doc_id", "same", "row", "place", "pieces", "piece", *_ABOUT, "output_sha256"])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, seen, output = hashlib.sha256(), 0, None
        for batch in batches:
            ends, outputs, restored = [], [], []
            for i, (count, piece, written) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("pieces", "piece", "output_sha256")))):
                digest.update(piece)
                seen, output = seen + 1, written or output
                if seen == count:
                    ends.append(i)
                    outputs.append(output)
                    restored.append(digest.hexdigest())
                    digest, seen, output = hashlib.sha256(), 0, None
            last = batch.take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*(last.column(c) for c in ("doc_id", *_ABOUT)), pa.array(outputs, pa.string()), pa.array(restored, pa.string())],
                                             ["doc_id", *_ABOUT, "output_sha256", "restored_sha256"])

    placed = pieces.mapInArrow(read, f"doc_id {kind}, same long, row long, place long, pieces int, piece binary, {_ABOUT_SQL}, output_sha256 string")
    return placed.sortWithinPartitions("same", "row", "place").mapInArrow(restore, f"doc_id {kind}, {_ABOUT_SQL}, output_sha256 string, restored_sha256 string")
