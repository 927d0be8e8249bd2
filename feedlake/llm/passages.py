"""Removal of passages that recur anywhere in a corpus, located with Aho-Corasick automata.

A passage recurs if a window of some number of words also starts elsewhere. Every window picks one short phrase
inside it, by a rule that looks only at the words (the phrase with the lowest hash), so equal windows pick equal
phrases. Phrases that are picked once need no further look. The others are confirmed as recurring, and dealt out
with the documents that hold them: each block of documents has an automaton of its own phrases, a shard that stays
small however many phrases a corpus has. All documents with such phrases are streamed through the automata, which
find every occurrence; the windows around them are then counted over the whole corpus to judge them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.prefilter import likely_in, mark_likely
from feedlake.llm.words import split_words, window_hashes

PHRASE_WORDS = 8
BLOCK_DOCS = 500  # documents that share one automaton
_PLACE = np.uint64((1 << 24) - 1)


def _picked(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each run of `reach` phrases, where the one with the lowest hash begins; of equal ones, the first."""
    places = np.arange(len(hashes), dtype=np.uint64)
    lowest, width = (hashes & ~_PLACE) | (places & _PLACE), 1
    while 2 * width <= reach:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    if reach > width:
        lowest = np.minimum(lowest[:width - reach], lowest[reach - width:])
    begins = places[:len(lowest)]
    return (begins + ((lowest - begins) & _PLACE)).astype(np.int64)


def _pick_phrases(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in split_words(batch.column(1), lower=False):
                ids, phrases = [], []
                for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    if b - a < size:
                        continue
                    places = np.unique(_picked(window_hashes(words.hashes[a:b], PHRASE_WORDS), size - PHRASE_WORDS + 1)) + a
                    ids += [first + i] * len(places)
                    phrases += [b" ".join(words.data[x:y].tobytes().split()) for x, y in zip(words.starts[places], words.ends[places + PHRASE_WORDS - 1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(phrases, pa.binary())], ["doc_id", "phrase"])
    return run


def _locate(size: int):
    """Windows of each text that hold a recurring phrase: their places and hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                yield block(batch.slice(start, BLOCK_DOCS))

    def block(part: pa.RecordBatch) -> pa.RecordBatch:
        automaton = ahocorasick.Automaton()
        for phrase in part.column(2).flatten().unique().to_pylist():
            automaton.add_word(f" {phrase.decode('latin-1')} ", True)  # one character for each byte
        automaton.make_automaton()
        places, hashes = [], []
        for first, words in split_words(part.column(1), lower=False):
            every = window_hashes(words.hashes, size).view(np.int64)
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                if b - a < size:
                    places.append(np.zeros(0, np.int32))
                    hashes.append(np.zeros(0, np.int64))
                    continue
                text = b" ".join(words.data[words.starts[a]:words.ends[b - 1]].tobytes().split())
                ends = np.cumsum(words.ends[a:b] - words.starts[a:b] + 1)  # of words, with a space before each
                hits = np.array([end for end, _ in automaton.iter(f" {text.decode('latin-1')} ")], np.int64)
                last = np.searchsorted(ends, hits)
                # a phrase ending with word w lies in the windows that begin from w - size + 1 to its first word
                change = np.zeros(b - a + 1, np.int64)
                np.add.at(change, np.maximum(last - size + 1, 0), 1)
                np.add.at(change, last - PHRASE_WORDS + 2, -1)
                held = np.flatnonzero(np.cumsum(change)[:b - a - size + 1])
                places.append(held.astype(np.int32))
                hashes.append(every[a + held])
        bounds = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [part.column(0), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(places))), pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(hashes)))],
            ["doc_id", "places", "hashes"])
    return run


def _remove(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                if places.is_valid:
                    places = places.values.to_numpy()
                    change += np.bincount(places, minlength=len(change)) - np.bincount(places + size, minlength=len(change))
                out = np.cumsum(change)[:len(words)] > 0
                counts.append(len(words))
                removed.append(int(out.sum()))
                kept.append(b" ".join(word for word, gone in zip(words, out.tolist()) if not gone) if removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_words", "n_removed", "kept"])
    return run


def remove_recurring(docs: DataFrame, size: int = 50) -> DataFrame:
    """`(doc_id, n_words, n_removed, kept)` of every row of `docs(doc_id, text)`.

    A word goes if it lies in a run of `size` words (more than `PHRASE_WORDS`) that also starts anywhere else, in
    the same document or another; no first occurrence is spared. `kept` holds the other words as UTF-8, joined by
    one space. A null text has no words, and a text of fewer than `size` words stays whole. A doc_id names one text:
    rows that repeat it are copies of each other. Other columns are ignored; no rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    picked = docs.mapInArrow(_pick_phrases(size), "doc_id long, phrase binary")
    recurring = picked.select("doc_id", "phrase", F.expr("count(*) over (partition by phrase)").alias("n")).where("n > 1")
    phrases = recurring.groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases")).checkpoint()
    held = likely_in(docs, phrases, "doc_id").join(phrases, "doc_id").select("doc_id", "text", "phrases")
    windows = held.mapInArrow(_locate(size), "doc_id long, places array<int>, hashes array<long>")
    windows = windows.select("doc_id", F.explode(F.arrays_zip("places", "hashes")).alias("x")).select("doc_id", "x.places", "x.hashes")
    found = (windows.select("doc_id", "places", F.expr("count(*) over (partition by hashes)").alias("n")).where("n > 1")
             .groupBy("doc_id").agg(F.collect_set("places").alias("places")).checkpoint())
    marked = mark_likely(docs, found, "doc_id")
    touched = marked.where("likely").join(found, "doc_id", "left").select("doc_id", "text", "places")
    whole = marked.where("NOT likely").select("doc_id", "text", F.lit(None).cast("array<int>").alias("places"))
    return touched.union(whole).mapInArrow(_remove(size), "doc_id long, n_words long, n_removed long, kept binary")
