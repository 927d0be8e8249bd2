"""Quality classifier: boosted trees over statistics of each document's bytes, words and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.trees import Trees, fit
from feedlake.llm.words import split_words

TRAINING_ROWS = 20_000  # labelled documents that a model is fitted on at most

# Groups of bytes whose share of a text is a statistic.
BYTE_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b" ", b"\n",
               b".", b",", b"!?", b"\"'", b"()[]", b"{}<>", b"#", b"$%&", b"*+=~^", b"|", b"/\\", b"@_", b":;", b"-"]
STATISTICS = len(BYTE_GROUPS) + 11


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; null and empty texts have zeros."""
    group = np.full(256, len(BYTE_GROUPS))
    for i, members in enumerate(BYTE_GROUPS):
        group[list(members)] = i
    blocks = []
    for first, words in split_words(texts, lower=False):
        count = len(words.bounds) - 1
        sizes = np.array([len((x.as_py() or "").encode()) for x in texts.slice(first, count)])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        text_of = np.repeat(np.arange(count), sizes)
        shares = np.bincount(text_of * (len(BYTE_GROUPS) + 1) + group[words.data], minlength=count * (len(BYTE_GROUPS) + 1)).reshape(count, -1)
        n_words = np.diff(words.bounds)
        length = words.ends - words.starts
        per_word, per_byte = np.maximum(n_words, 1), np.maximum(sizes, 1)
        extra = np.zeros((count, 6))
        for i, (a, b, x, y) in enumerate(zip(words.bounds[:-1], words.bounds[1:], ends[:-1], ends[1:])):
            if a == b:
                continue
            _, seen = np.unique(words.hashes[a:b], return_counts=True)
            # Distinct words of each stretch of 100 words, over the whole text.
            fresh = sum(len(np.unique(words.hashes[i:min(i + 100, b)])) for i in range(a, b, 100))
            lines = words.data[x:y].tobytes().split(b"\n")
            extra[i] = (len(seen) / (b - a), seen.max() / (b - a), fresh / (b - a),
                        len(set(lines)) / len(lines), len(lines), (y - x) / len(lines))
        mean = _per_text(length, words.bounds) / per_word
        square = _per_text(length.astype(float) ** 2, words.bounds) / per_word
        blocks.append(np.column_stack([
            shares[:, :-1] / per_byte[:, None], np.log1p(sizes), np.log1p(n_words), mean, np.sqrt(np.maximum(square - mean ** 2, 0)),
            _per_text(length > 12, words.bounds) / per_word, extra]))
    return np.concatenate(blocks) if blocks else np.zeros((0, STATISTICS))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = statistics(batch.column(1))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * STATISTICS, pa.int32()), pa.array(rows.ravel()))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["label", "row"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Trees:
    """Fit a model to the texts of `docs(doc_id, text)` that `labels(doc_id, <label>)` marks 0 or 1.

    At most `rows` labelled ids are used, chosen by a hash of the id, so that the fit runs in one process;
    their statistics are computed on the cluster. Null labels are left out. Without any labelled text the
    model gives every text the same score.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = marked.mapInArrow(_measure, "label int, row array<double>").toPandas()
    data = np.array(found["row"].tolist()).reshape(len(found), STATISTICS)
    order = np.lexsort([*data.T, found["label"]])  # tasks may end in any order
    return fit(data[order], found["label"].to_numpy(float)[order])


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """The same rows with `score` (0 to 1; higher: label 1 is likelier) of the whole text, empty and null ones too.

    An older column named `score` is replaced.
    """
    kept = [c for c in docs.columns if c != "score"]
    schema = docs.select(*kept, F.lit(0.0).alias("score")).schema
    model = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.value.score(statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found)], [*kept, "score"])

    return docs.mapInArrow(run, schema)
