"""Token ids in a bit-packed store that is written in document order and read back in whole or by document.

The store is a folder of Parquet files that Spark commits, so lost tasks leave no broken files. A row is a
block: some neighbouring documents, the lengths of their id runs, and all their ids packed with the fewest
bits that the vocabulary needs. Every id takes the same number of bits, so id k of a block begins at bit
k * width and any run can be unpacked alone, with numpy.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models
from tokenizers.pre_tokenizers import ByteLevel

from feedlake.llm.ordering import cut_points, range_of
from feedlake.llm.words import split_words

BLOCK_IDS = 1 << 18   # a block closes when it holds so many ids; one longer document is a block of its own
KEPT_WORDS = 500_000  # words whose ids a worker remembers
BLOCKS = "piece int, block int, width int, first_id long, doc_ids array<long>, lengths array<int>, ids binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack whole numbers below 2**width, lowest bit first, without gaps."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    parts = [np.packbits((ids[i:i + 65536, None] >> np.arange(width) & 1).astype(np.uint8), bitorder="little") for i in range(0, len(ids), 65536)]
    return b"".join(part.tobytes() for part in parts)


def unpack(data: bytes, width: int, start: int, count: int) -> np.ndarray:
    """`count` numbers from number `start` of what `pack` made."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count, start * width // 8).astype(np.uint32)
    first = start * width // 8
    part = np.frombuffer(data, np.uint8, ((start + count) * width + 7) // 8 - first, first)
    bits = np.unpackbits(part, bitorder="little")[start * width - first * 8:][:count * width]
    return bits.reshape(count, width) @ (np.uint32(1) << np.arange(width, dtype=np.uint32))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids of lower-cased words, packed as 32-bit integers and made when first asked for.

    The tokenizer cuts texts at white space before it merges anything, so a text's ids are its words' ids.
    It also cuts between a letter or digit and a full stop or comma.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # The model's own cache of words is slow when most of them are new.
        self.model = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=model["end_of_word_suffix"], cache_capacity=0)
        self.tokenizer.model = self.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(128, 256)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        text = word.decode()
        if len(word) > 1 and word[-1:] in (b".", b",") and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        elif text.isalpha() and (text.isascii() or max(text) < "\u0100"):  # one piece, and no letters to compose
            spelt = text if text.isascii() else text.lower().translate(self.spelling)
            ids = _packed([token.id for token in self.model.tokenize(spelt)])
        else:
            ids = self.whole(text)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text. Each distinct word of a stretch of texts is looked up once."""
        for first, words in split_words(texts, lower=True, size=2 << 20):
            _, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            data = words.data.tobytes()
            lowered = data.lower()
            known = [self[lowered[a:b]] for a, b in zip(words.starts[example].tolist(), words.ends[example].tolist())]
            counts = np.fromiter(map(len, known), np.int64, len(known)) // 4
            begins = np.cumsum(counts) - counts
            table = np.frombuffer(b"".join(known), "<u4")
            ends = np.concatenate([[0], np.cumsum(counts[which])])
            ids = table[np.arange(ends[-1]) - np.repeat(ends[:-1] - begins[which], counts[which])]
            marked = b"<|" in data
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                text = texts[first + i].as_py() if marked else None
                if text and "<|" in text:  # may name a special token, whose letters count as they are
                    yield np.frombuffer(self.whole(text), "<u4")
                else:
                    yield ids[ends[a]:ends[b]]


@lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    return _Words(path)


def _encode(name: str, end_id: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                ids = [np.append(x, np.uint32(end_id)) for x in words.encode(part.column(2))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(x) for x in ids], pa.int32()), pa.array([pack(x, width) for x in ids], pa.binary())],
                    ["piece", "doc_id", "n", "ids"])
    return run


def _blocks(width: int):
    def close(piece, block, first, docs):
        ids = pack(np.concatenate([unpack(data, width, 0, n) for _, n, data in docs]), width)
        return [piece, block, width, first, [d[0] for d in docs], [d[1] for d in docs], ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("piece", pa.int32()), ("block", pa.int32()), ("width", pa.int32()), ("first_id", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("ids", pa.binary())])
        piece, block, first, held, docs = None, 0, 0, 0, []

        def row():
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(close(piece, block, first, docs), schema)], schema=schema)

        for batch in batches:
            for at, doc_id, n, data in zip(*(column.to_pylist() for column in batch.columns)):
                if docs and (at != piece or held >= BLOCK_IDS):
                    yield row()
                    block, first, held, docs = block + 1, first + held, 0, []
                if at != piece:
                    piece, block, first = at, 0, 0
                docs.append((doc_id, n, data))
                held += n
        if docs:
            yield row()
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, pieces: int | None = None) -> None:
    """Encode the whole text of every row of `docs(doc_id, text)` and write the store `path`, by ascending doc_id.

    Each document ends with `end_id`; a null or empty text has that id alone. Rows that repeat a doc_id are
    kept, next to each other and in order of their texts' ids; a null doc_id comes first. No rows give an empty
    store. `pieces`: ranges of ids that are put in order separately, by default four for each shuffle partition.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        width = max(end_id, len(json.load(file)["model"]["vocab"]) - 1).bit_length()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = cut_points(docs, "doc_id", pieces or 4 * partitions)
    rows = docs.select(range_of(F.col("doc_id"), cuts).cast("int").alias("piece"), F.col("doc_id").cast("long"), "text")
    tokens = rows.mapInArrow(_encode(tokenizer_file.rsplit("/", 1)[-1], end_id, width), "piece int, doc_id long, n int, ids binary")
    blocks = tokens.repartition(partitions, "piece").sortWithinPartitions("piece", "doc_id", "ids").mapInArrow(_blocks(width), BLOCKS)
    blocks.write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """`(doc_id, start, n_tokens, token_ids)` of every document: ids before it in the store, and its own ids.

    `token_ids` are little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("piece").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)")).alias("n"))
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)  # one row for each piece
    starts = sizes.select("piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("piece_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                start, width, docs, lengths, data = (column[block].as_py() for column in batch.columns)
                places = np.concatenate([[0], np.cumsum(lengths)])
                ids = [unpack(data, width, int(a), n).astype("<u4").tobytes() for a, n in zip(places, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(start + places[:-1]), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "token_ids"])

    placed = blocks.join(starts, "piece").select(F.col("piece_start") + F.col("first_id"), "width", "doc_ids", "lengths", "ids")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, token_ids binary")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, unpacked from its own block alone (several if the id repeats)."""
    found = spark.read.schema(BLOCKS).parquet(path).where(F.array_contains("doc_ids", F.lit(doc_id).cast("long"))).collect()
    out = []
    for row in found:
        places = np.concatenate([[0], np.cumsum(row.lengths)])
        out += [unpack(bytes(row.ids), row.width, int(places[i]), row.lengths[i]) for i, x in enumerate(row.doc_ids) if x == doc_id]
    return out
