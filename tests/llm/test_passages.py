import random
import re
from collections import Counter

from feedlake.llm.passages import remove_recurring


def brute_force(rows, size):
    """Words left of each text when all its windows are counted over all texts."""
    texts = [(doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows]
    seen = Counter(tuple(w[i:i + size]) for _, w in texts for i in range(len(w) - size + 1))
    out = []
    for doc_id, words in texts:
        gone = {j for i in range(len(words) - size + 1) if seen[tuple(words[i:i + size])] > 1 for j in range(i, i + size)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["é,", "x y", "Ω"]
    shared = [rng.choices(words, k=k) for k in (12, 13, 20, 60)]
    rows = [(900, None), (901, ""), (902, " \n "), (903, "a " * 40), (904, "short"), (905, " ".join(shared[0]))]
    for doc_id in range(150):
        text = rng.choices(words, k=rng.randrange(40))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(shared)
            cut = rng.randrange(4)
            text += passage[cut:] + rng.choices(words, k=rng.randrange(8))
        rows.append((doc_id, rng.choice([" ", "\n ", "\t"]).join(text)))
    rows += [(200 + i, rows[20 + i][1]) for i in range(5)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, places string")
    found = sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in remove_recurring(docs, size=12).collect())
    assert found == brute_force(rows, 12)


def test_empty_table(spark):
    assert remove_recurring(spark.createDataFrame([], "doc_id long, text string")).count() == 0
