import random
import re

import pytest

from feedlake.llm.components import connected_components
from feedlake.llm.jaccard import similarity_groups


def brute_force(rows, size, percent):
    """Component ids by comparing every pair of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {(k, len(sets[k]), group[k]) for k in sets}


def near_copies(seed):
    """Made-up texts: families of copies with a few words changed, which link in chains."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    rows = []
    for _ in range(6):
        base = rng.choices(words, k=rng.choice([4, 30, 120]))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.3:
                base = copy
            rows.append((len(rows) * 3 + 1, rng.choice([" ", "\n", "\t "]).join(copy)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, size, percent):
    rows = near_copies(size) + [(9001, None), (9002, ""), (9003, " \n"), (9004, "one"), (9005, "ONE "), (9006, "one two"), (9007, "É x"), (9008, "é x")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, component_id int, token int")
    assert {tuple(r) for r in similarity_groups(docs, size, percent).collect()} == brute_force(rows, size, percent)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_groups(empty).count() == 0
    twice = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert [tuple(r) for r in similarity_groups(twice).orderBy("doc_id").collect()] == [(3, 2, 3), (5, 2, 3), (5, 2, 3)]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400), (7, 7), (None, 3)], "a long, b long")
    found = {tuple(r) for r in connected_components(links).collect()}
    assert found == {(i, 0) for i in range(101)} | {(500, 400), (400, 400)}
