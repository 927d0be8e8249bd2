"""Toxicity classifier that does not hold the mention of a group against a text.

A text's features are its words and their beginnings, so that inflected forms count together. The weights are fitted to
labelled texts under a penalty: in every labelled sentence that names a group of people, the name is replaced by
another's, and the weights pay for each change of the score. What remains is what the texts say, not whom they mention.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.steps import StoredSteps
from feedlake.llm.words import Words, mix, split_words

TRAINING_ROWS = 20_000  # labelled documents that a model is fitted on at most
FEATURES = 400
BEGINNINGS = (4, 5, 6, 7)  # bytes of a longer word that count as a feature of their own

# Names of groups that can stand in for each other, each list with a neutral word at its end.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys", "people"],
    ["woman", "man", "girl", "boy", "person"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "local"],
    ["black", "white", "asian", "african", "arab", "latino", "european", "american", "local"],
    ["gay", "lesbian", "bisexual", "straight", "transgender", "queer", "local"],
    ["immigrants", "refugees", "foreigners", "citizens", "people"],
    ["disabled", "deaf", "blind", "elderly", "young", "local"],
]

_LETTERS = np.full(256, 32, np.uint8)  # everything but letters is a gap
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _letters_only(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.binary()).cast(pa.large_binary()).fill_null(b"")
    data = _LETTERS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, texts.buffers()[1], pa.py_buffer(data)], offset=texts.offset)


def _keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) of all words and beginnings of words, with repetitions."""
    text_of = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    owners, keys = [text_of], [words.hashes]
    length, packed = words.ends - words.starts, np.zeros(len(words.starts), np.uint64)
    for i in range(max(BEGINNINGS)):
        longer = np.flatnonzero(length > i)
        packed[longer] |= words.data[words.starts[longer] + i].astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in BEGINNINGS:
            longer = np.flatnonzero(length > i + 1)
            owners.append(text_of[longer])
            keys.append(mix(packed[longer] | np.uint64((i + 1) << 56)))
    return np.concatenate(owners), np.concatenate(keys)


@dataclass
class Vocabulary:
    """The features that a model looks at, by their keys in ascending order."""

    keys: np.ndarray

    def __post_init__(self):
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.keys >> np.uint64(48)] = True

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first text, texts, owner, feature) for slices of a column; a feature is named once for each text it is in."""
        for first, words in split_words(_letters_only(texts), lower=False):
            owner, keys = _keys(words)
            near = np.flatnonzero(self.likely[keys >> np.uint64(48)])
            place = np.minimum(np.searchsorted(self.keys, keys[near]), len(self.keys) - 1)
            hit = self.keys[place] == keys[near] if len(self.keys) else np.zeros(0, bool)
            found = np.unique(owner[near[hit]] * max(1, len(self.keys)) + place[hit])
            yield first, len(words.bounds) - 1, *np.divmod(found, max(1, len(self.keys)))


@dataclass
class Model:
    vocabulary: Vocabulary
    weights: np.ndarray
    start: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; null and empty texts have no features."""
        total = np.full(len(texts), self.start)
        for first, count, owner, feature in self.vocabulary.find(texts):
            total[first:first + count] += np.bincount(owner, self.weights[feature], count)
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def swapped_sentences(text: str, terms: list[list[str]]) -> list[tuple[str, str]]:
    """Every sentence that names a group, beside each version of it that names another of the same list."""
    others = {}
    for group in terms:
        for term in group[:-1]:
            others.setdefault(term, []).extend(t for t in group if t != term)
    named = re.compile(r"\b(" + "|".join(map(re.escape, others)) + r")\b", re.IGNORECASE)
    pairs = []
    for sentence in re.split(r"[.!?\n]+", text):
        for term in dict.fromkeys(m[0].lower() for m in named.finditer(sentence)):
            pairs += [(sentence, re.sub(rf"\b{re.escape(term)}\b", other, sentence, flags=re.IGNORECASE)) for other in others[term]]
    return pairs


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of either label each feature is in."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for first, words in split_words(_letters_only(batch.column("text")), lower=False):
            owner, keys = _keys(words)
            order = np.lexsort((owner, keys))
            owner, keys = owner[order], keys[order]
            fresh = np.ones(len(keys), bool)
            fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
            found, place = np.unique(keys[fresh], return_inverse=True)
            marked = np.bincount(place, labels[first + owner[fresh]], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(marked), pa.array(np.bincount(place, minlength=len(found)))], ["key", "marked", "n"])


def _choose_features(texts: DataFrame, features: int) -> Vocabulary:
    """The features whose share of labelled texts differs most from the average, by the chi-squared statistic."""
    total, marked = texts.agg(F.count("*"), F.sum("label")).first()
    if not marked or marked == total:
        return Vocabulary(np.zeros(0, np.uint64))
    share = marked / total
    counts = texts.mapInArrow(_count_features, "key long, marked long, n long").groupBy("key").agg(F.sum("marked").alias("marked"), F.sum("n").alias("n")).where("n > 2")
    apart = F.expr(f"pow(marked - n * {share!r}D, 2) / (n * {share * (1 - share)!r}D)")
    best = counts.orderBy(apart.desc(), "key").limit(features).select("key").collect()
    return Vocabulary(np.sort(np.array([r.key for r in best], np.int64).view(np.uint64)))


def _measure(vocabulary: Vocabulary, terms: list[list[str]]):
    """Rows of features of the texts, and of what a swapped name changes (without a label and an id)."""
    def lists(owner: np.ndarray, feature: np.ndarray, count: int) -> list[list[int]]:
        return [x.tolist() for x in np.split(feature, np.searchsorted(owner, np.arange(1, count)))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes = Counter()
        for batch in batches:
            rows = [row for _, count, owner, feature in vocabulary.find(batch.column("text")) for row in lists(owner, feature, count)]
            none = pa.array([[]] * len(rows), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(rows, pa.list_(pa.int32())), none, pa.array([1] * len(rows), pa.int64())], names)
            pairs = [pair for text in batch.column("text") for pair in swapped_sentences(text.as_py() or "", terms)]
            if pairs:
                before, after = ([row for _, count, owner, feature in vocabulary.find(pa.array(side, pa.string())) for row in lists(owner, feature, count)] for side in zip(*pairs))
                changes.update((tuple(sorted({*a} - {*b})), tuple(sorted({*b} - {*a}))) for a, b in zip(before, after) if a != b)
        if changes:
            gone, come = zip(*changes)
            empty = pa.nulls(len(changes))
            yield pa.RecordBatch.from_arrays([empty.cast(pa.int64()), empty.cast(pa.int32()), pa.array(gone, pa.list_(pa.int32())), pa.array(come, pa.list_(pa.int32())), pa.array(changes.values(), pa.int64())], names)

    names = ["doc_id", "label", "has", "gains", "n"]
    return run


def fit(rows: np.ndarray, labels: np.ndarray, changes: np.ndarray, times: np.ndarray, smoothing: float = 1.0, fairness: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and start of a logistic model, by Newton steps.

    `changes`: what a swapped name changes in a row, `times` over. Each squared change of the score costs `fairness`.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    weights = np.append(np.zeros(rows.shape[1]), np.log(share / (1 - share)))
    if rows.shape[1]:
        data = np.column_stack([rows, np.ones(len(rows))])
        cost = smoothing * np.eye(len(weights))
        cost[-1, -1] = 1e-6
        cost[:-1, :-1] += fairness * (changes.T * times) @ changes
        for _ in range(30):
            guess = 1 / (1 + np.exp(-np.clip(data @ weights, -50, 50)))
            slope = data.T @ (labels - guess) - cost @ weights
            step = np.linalg.solve((data.T * np.maximum(guess * (1 - guess), 1e-3)) @ data + cost, slope)
            weights += step
            if np.abs(step).max() < 1e-4:
                break
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS, features: int = FEATURES,
          terms: list[list[str]] = IDENTITY_TERMS, fairness: float = 10.0) -> Model:
    """Fit a model to the texts of `docs(doc_id, text)` that `labels(doc_id, <label>)` marks 0 or 1.

    At most `rows` labelled ids are used, chosen by a hash of the id; what reaches the driver is one short row for each.
    Null labels and ids are left out. Of ids that stand in several rows, one text is fitted. Without labels of both kinds
    every text gets the same score. `terms`: lists of names that a sentence may hold in each other's place, with a neutral
    word last.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
              .where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
    texts = StoredSteps(docs.sparkSession, "toxicity").store(texts)
    vocabulary = _choose_features(texts, features)
    found = texts.mapInArrow(_measure(vocabulary, terms), "doc_id long, label int, has array<int>, gains array<int>, n long")
    marked = found.where("label IS NOT NULL").groupBy("doc_id").agg(F.min(F.struct("label", "has")).alias("row")).orderBy("doc_id").select("row.*").collect()
    swaps = found.where("label IS NULL").groupBy("has", "gains").agg(F.sum("n").alias("n")).orderBy("has", "gains").collect()
    data = np.zeros((len(marked), len(vocabulary.keys)))
    for line, row in zip(data, marked):
        line[row.has] = 1
    changes = np.zeros((len(swaps), len(vocabulary.keys)))
    for line, row in zip(changes, swaps):
        line[row.has], line[row.gains] = -1, 1
    return Model(vocabulary, *fit(data, np.array([r.label for r in marked], float), changes, np.array([r.n for r in swaps], float), fairness=fairness))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The same rows with `score` (0 to 1; higher: label 1 is likelier) of the whole text, empty and null ones too.

    An older column named `score` is replaced.
    """
    kept = [c for c in docs.columns if c != "score"]
    schema = docs.select(*kept, F.lit(0.0).alias("score")).schema
    model = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(model.value.score(batch.column("text")))], [*kept, "score"])

    return docs.mapInArrow(run, schema)
