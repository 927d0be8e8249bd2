"""Byte-level BPE with the tiktoken library and a rank file: texts to packed token ids, and back to bytes."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# How the vocabulary's texts were cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
_LONG_GAP = regex.compile(r"\s{1000,}")
_SAFE = regex.compile(r"(?<=[\p{L}\p{N}])(?=[ \n])")


@lru_cache(maxsize=4)
def _encodings(path: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The encoding, and one that takes a whole text as a single match of the split pattern."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                 for name, pattern in (("split", SPLIT_PATTERN), ("whole", r"(?s:.+)")))


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text where a match always ends: after a letter or digit that white space follows."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        cut = _SAFE.search(text, start + PIECE_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str, path: str) -> np.ndarray:
    """The token ids of one text. Special tokens are ordinary text.

    The split pattern looks ahead in white space, which takes a stack as deep as the gap is long; long gaps
    are therefore cut out by the pattern's own rule: all but the last character before a word are one match.
    """
    encoding, whole = _encodings(path)
    ids: list[int] = []
    start = 0
    for gap in _LONG_GAP.finditer(text) if len(text) >= 1000 else ():
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        for piece in _pieces(text[start:gap.start()]):
            ids += encoding.encode_ordinary(piece)
        ids += whole.encode_ordinary(text[gap.start():end])
        start = end
    for piece in _pieces(text[start:]):
        ids += encoding.encode_ordinary(piece)
    return np.array(ids, "<u4")


def decode_ids(ids: bytes, path: str) -> bytes:
    """The bytes that packed token ids stand for, which need not be whole characters."""
    return _encodings(path)[0].decode_bytes(np.frombuffer(ids, "<u4").tolist())


def _with_column(df: DataFrame, source: str, name: str, function) -> DataFrame:
    """Add a binary column computed from one column, value by value, a few rows at a time."""
    kept = [c for c in df.columns if c != name]
    schema = StructType([df.schema[c] for c in kept] + [StructField(name, BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                values = pa.array([function(x.as_py()) for x in part.column(source)], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), values], [*kept, name])

    return df.mapInArrow(run, schema)


def _local(name: str) -> str:
    return SparkFiles.get(name)


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each row's whole text, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no ids (an empty value, not null). Every row is encoded by itself, so repeated
    rows give the same ids; an older column named `ids` is replaced. `rank_file` is sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    return _with_column(docs, text, ids, lambda x: encode_text(x or "", _local(name)).tobytes())


def decode(tokens: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the raw bytes that each row's packed token ids stand for; null ids stand for none."""
    tokens.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    return _with_column(tokens, ids, decoded, lambda x: decode_ids(x or b"", _local(name)))
