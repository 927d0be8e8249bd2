"""Similarity join of documents on word shingles: prefix filtering with rare shingles first.

Two documents link when their sets of word n-grams overlap enough (Jaccard similarity). The join works on
distinct sets, so exact copies cost one member each. Every set is put in one global order, rare shingles
first; two sets that are similar enough must then share a shingle among the first few of both, and large sets
several. Pairs that meet there pass a length, a positional and a suffix filter before they are compared in full.

Groups of many near copies would give pairs by the square of their size. Each shingle's most central set
(the one where it comes earliest) is compared first; only sets that this leaves in different components
are then paired with each other, which loses no component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.llm.prefilter import likely_in
from feedlake.llm.words import mix, split_words, window_hashes
from feedlake.session import work_dir

FREQUENCY_BITS = 16  # words, and shingles, are counted in 2**16 groups each by hash, whatever the size of the corpus
LOG_STEPS = 16  # logarithms of frequencies are whole numbers of this part of a bit, so that equal shingles have equal sums
SHARED_STEP = 128  # for this many shingles in a set, similar sets must share one more in their prefixes
SKETCH_WORDS = 4
SETS = ("doc_id long, n_shingles long, same1 long, same2 long, prefix array<long>, "
        + ", ".join(f"sketch{i} long" for i in range(SKETCH_WORDS)) + ", sketch array<long>")


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of a text's shingles; a text with fewer words is one shingle."""
    if 0 < len(hashes) < size:
        return window_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return window_hashes(hashes, size)


@dataclass
class Frequencies:
    """How often words and shingles occur, by groups of hashes, as far as the order of shingles needs it."""

    word: np.ndarray      # logarithm of a word's share of all words
    shingle: np.ndarray   # class of the shingles that stand out from their group's usual count
    total: int            # logarithm of the number of words

    def classes(self, words: np.ndarray, shingles: np.ndarray, size: int) -> np.ndarray:
        """A class from 0 (rare) to 63 (frequent) for each shingle of a text.

        Most shingles are about as frequent as their words make them. Set phrases are more frequent; their own counts show.
        """
        if len(words) < size:
            return np.zeros(len(shingles), np.uint64)
        sums = np.concatenate([[0], np.cumsum(self.word[words >> np.uint64(64 - FREQUENCY_BITS)])])
        expected = (self.total + sums[size:] - sums[:-size]) // LOG_STEPS
        return np.maximum(_class_of(expected), self.shingle[shingles >> np.uint64(64 - FREQUENCY_BITS)]).astype(np.uint64)


def _class_of(log_count: np.ndarray) -> np.ndarray:
    return np.clip(log_count + 32, 0, 63).astype(np.int64)


def _count_groups(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = 1 << FREQUENCY_BITS
        total = np.zeros(2 * groups, np.int64)
        for batch in batches:
            for _, words in split_words(batch.column(0), lower=True):
                for first, hashes in (0, words.hashes), (groups, window_hashes(words.hashes, size)):
                    total[first:first + groups] += np.bincount((hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), minlength=groups)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])
    return run


def _frequencies(docs: DataFrame, size: int) -> Frequencies:
    """Counts of all documents' words and shingles."""
    rows = (docs.select("text").mapInArrow(_count_groups(size), "slot long, n long")
            .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())  # at most 2 * 2**FREQUENCY_BITS rows
    counts = np.zeros(2 << FREQUENCY_BITS)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    words, shingles = np.split(counts, 2)
    middle, high = np.quantile(shingles, [0.5, 0.84])
    extra = shingles - middle - 4 * (high - middle)  # beyond what chance explains
    total = max(1.0, words.sum())
    return Frequencies(np.round(np.log2(np.maximum(words, 1) / total) * LOG_STEPS).astype(np.int64),
                       np.where(extra > 0, _class_of(np.log2(np.maximum(extra, 1))), 0), int(np.log2(total) * LOG_STEPS))


def _sketch(tokens: np.ndarray, size: int) -> np.ndarray:
    """`size` bits (a power of two), each telling whether an odd number of tokens fall on it."""
    bits = np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), pa.array(np.concatenate(values)))


def _build_sets(size: int, percent: int, frequencies: Frequencies):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in split_words(batch.column(1), lower=True):
                ids = batch.column(0).slice(first, len(words.bounds) - 1)
                counts, same, prefixes, sketches, wide = [], [], [], [], []
                for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                    shingles = _shingles(words.hashes[a:b], size)
                    order = frequencies.classes(words.hashes[a:b], shingles, size)
                    tokens = np.unique((order << np.uint64(58)) | (shingles & np.uint64((1 << 58) - 1)))
                    n = len(tokens)
                    counts.append(n)
                    same.append((np.add.reduce(mix(tokens)), np.add.reduce(mix(~tokens))))
                    prefixes.append(tokens[:n - (percent * n + 99) // 100 + 1 + n // SHARED_STEP].view(np.int64) if n else tokens.view(np.int64))
                    sketches.append(_sketch(tokens, 64 * SKETCH_WORDS))
                    wide.append(_sketch(tokens, max(64 * SKETCH_WORDS, 1 << int(n // 2).bit_length())))
                same = np.array(same, np.uint64).view(np.int64)
                sketches = np.array(sketches)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), pa.array(same[:, 0]), pa.array(same[:, 1]),
                     _lists(prefixes), *(pa.array(sketches[:, i]) for i in range(SKETCH_WORDS)), _lists(wide)],
                    ["doc_id", "n_shingles", "same1", "same2", "prefix", *(f"sketch{i}" for i in range(SKETCH_WORDS)), "sketch"])
    return run


def _compare(size: int, percent: int):
    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, words in split_words(texts, lower=True):
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                yield np.unique(_shingles(words.hashes[a:b], size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _may_link(percent: int, positions: bool) -> str:
    """SQL test of two sets x and y: sizes, positions of the shared shingle, and the rest by sketches.

    A bit of a sketch tells whether an even or odd number of a set's shingles fall on it, so two sketches
    differ in no more bits than the sets differ in shingles.
    """
    total = "(x.n_shingles + y.n_shingles)"
    needed = f"{percent} * {total}"
    differ = " + ".join(f"bit_count(x.sketch{i} ^ y.sketch{i})" for i in range(SKETCH_WORDS))
    tests = [f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)",
             f"({total} - ({differ})) * {100 + percent} >= 2 * {needed}"]
    return " AND ".join([_places_allow("x", "y", percent), *tests[1:]] if positions else tests)


def _places_allow(x: str, y: str, percent: int) -> str:
    """SQL test of two sets by their sizes and the places of one shared shingle: can the rest make them similar?"""
    most = f"(least({x}.pos, {y}.pos) + least({x}.n_shingles - {x}.pos, {y}.n_shingles - {y}.pos))"
    return (f"100 * least({x}.n_shingles, {y}.n_shingles) >= {percent} * greatest({x}.n_shingles, {y}.n_shingles)"
            f" AND {most} * {100 + percent} >= {percent} * ({x}.n_shingles + {y}.n_shingles)")


def similarity_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """`(doc_id, n_shingles, component_id)` of every row of `docs(doc_id, text)`.

    `size`: words in a shingle. `percent`: least Jaccard similarity of two linked documents, in hundredths (50 to 100).
    `component_id`: the smallest doc_id that links lead to. Letters A-Z count as a-z. A text with fewer
    words than a shingle is one shingle; null and blank texts have none and stay alone. Rows that repeat a
    doc_id share a component, and one of their texts is compared. Other columns are ignored; no rows give
    no rows.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = docs.mapInArrow(_build_sets(size, percent, _frequencies(docs, size)), SETS).checkpoint()
    same = ["n_shingles", "same1", "same2"]
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("set_id"))
    kept = sets.where("n_shingles > 0").join(classes, same).where("doc_id = set_id").dropDuplicates(["set_id"])

    by_token = "over (partition by token)"
    shared = (kept.select("set_id", "n_shingles", F.posexplode("prefix").alias("pos", "token"))
              .select("*", F.expr(f"min(struct(pos, n_shingles, set_id)) {by_token}").alias("centre"))
              .select("*", F.expr(f"max(set_id) {by_token} <> min(set_id) {by_token}").alias("met"))
              .where("met").alias("own").select("set_id", "n_shingles", "pos", "token", F.col("centre.set_id").alias("centre"),
                                                F.expr(_places_allow("own", "centre", percent)).alias("near")))
    shared = _stored(shared)
    sketches = kept.select("set_id", "n_shingles", *(f"sketch{i}" for i in range(SKETCH_WORDS)), "sketch").checkpoint()

    pairs = shared.where("set_id <> centre AND near").select(F.col("centre").alias("a"), F.col("set_id").alias("b"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    central = _verified(docs, _plausible(pairs, sketches, percent), size, percent).checkpoint()
    groups = connected_components(central)

    rest = (shared.drop("centre", "near").join(groups, F.expr("set_id = node"), "left")
            .withColumn("group", F.coalesce("component", "set_id")).drop("node", "component"))
    open_tokens = rest.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("token")
    rest = rest.join(open_tokens, "token").join(sketches.drop("n_shingles", "sketch"), "set_id")
    pairs = (rest.alias("x").join(rest.alias("y"), F.expr(f"x.token = y.token AND x.group < y.group AND {_may_link(percent, positions=True)}"))
             .groupBy(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
             .agg(F.count("*").alias("met"), F.first(F.least("x.n_shingles", "y.n_shingles")).alias("smaller"))
             .where(f"met > smaller div {SHARED_STEP}").select("a", "b"))
    groups = connected_components(central.union(_verified(docs, _plausible(pairs, sketches, percent), size, percent)))

    named = classes.join(groups, F.expr("set_id = node"), "left").select(*same, F.coalesce("component", "set_id").alias("component_id"))
    return sets.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows from a new table in the shared folder; unlike a checkpoint, it is compressed."""
    path = work_dir(rows.sparkSession, "similarity")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs `(a, b)` whose sketches, which are longer for larger sets, leave room for enough shared shingles."""
    folded = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (p, q) -> p ^ q)"
    near = (pairs.join(sketches.alias("x"), F.expr("a = x.set_id")).join(sketches.alias("y"), F.expr("b = y.set_id"))
            .where(_may_link(percent, positions=False)).select(
                "a", "b", F.expr("x.n_shingles + y.n_shingles").alias("total"),
                F.expr(f"if(size(x.sketch) > size(y.sketch), {folded.format('x.sketch')}, x.sketch)").alias("p"),
                F.expr(f"if(size(y.sketch) > size(x.sketch), {folded.format('y.sketch')}, y.sketch)").alias("q")))
    differ = "aggregate(zip_with(p, q, (i, j) -> bit_count(i ^ j)), 0, (sum, n) -> sum + n)"
    # sizes that differ more than twofold are out already, so folding once makes the sketches as long
    return near.where(f"(total - {differ}) * {100 + percent} >= 2 * {percent} * total").select("a", "b")


def _verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs `(a, b)` whose whole texts are similar enough."""
    pairs = pairs.checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), "a", "b")
    texts = likely_in(docs, ends, "doc_id").join(ends, "doc_id").groupBy("a", "b").agg(
        F.max(F.when(F.col("doc_id") == F.col("a"), F.col("text"))).alias("x"),
        F.max(F.when(F.col("doc_id") == F.col("b"), F.col("text"))).alias("y"))
    return texts.mapInArrow(_compare(size, percent), "a long, b long")
