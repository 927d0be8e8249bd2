"""The toxicity model on made-up texts: it finds rude ones, whatever the form of a word, and allows neutral mentions of groups."""
import random

import pyarrow as pa

from feedlake.llm import toxicity


def made_up_texts(seed, count):
    """(text, label): rude texts mostly mention women, but what makes them rude is another word."""
    rng = random.Random(seed)
    plain = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(200)]
    rows = []
    for _ in range(count):
        rude = rng.random() < 0.3
        words = rng.choices(plain, k=rng.choice([8, 30, 100]))
        if rude and rng.random() < 0.7:
            words.insert(rng.randrange(len(words)), rng.choice(["blargh", "grumblefest", "grumbling", "Grumbled,"]))
        if rng.random() < (0.9 if rude else 0.02):
            words.insert(rng.randrange(len(words)), "women")
        rows.append((" ".join(words) + ".", int(rude)))
    return rows


def test_mentions_of_groups_are_not_held_against_a_text(spark):
    rows = made_up_texts(1, 3000)
    docs = spark.createDataFrame([(i, t, 0.1) for i, (t, _) in enumerate(rows)] + [(9000, None, 0.1), (9001, "", 0.1), (None, "x", 0.1), (5, "again", 0.1)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)] + [(9000, None), (9001, 0), (None, 1), (77777, 1)], "doc_id long, toxic int")
    fair, unfair = toxicity.train(docs, labels), toxicity.train(docs, labels, fairness=0.0)
    texts = pa.array(["wordaa women wordab", "wordaa people wordab", "wordaa blargh wordab", "grumbler wordab", None, ""])
    scores, before = fair.score(texts), unfair.score(texts)
    assert before[0] - before[1] > 0.5 and abs(scores[0] - scores[1]) < 0.05
    assert scores[0] < 0.5 < min(scores[2], scores[3]) and scores[4] == scores[5] < 0.5
    scored = toxicity.score(docs, fair)
    assert scored.count() == docs.count() and scored.columns == docs.columns


def test_held_out_texts(spark):
    rows = [(t.replace("women", "then"), int("blargh" in t or "rumbl" in t)) for t, _ in made_up_texts(2, 2000)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows[:1500])], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = model.score(pa.array([t for t, _ in rows[1500:]])) >= 0.5
    assert (found == [bool(y) for _, y in rows[1500:]]).mean() > 0.98


def test_without_labels_all_scores_are_equal(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score(docs, model).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_swapped_sentences():
    found = toxicity.swapped_sentences("No names here. Old Women sing! Women", [["women", "men", "people"]])
    assert found == [(" Old Women sing", " Old men sing"), (" Old Women sing", " Old people sing"), (" Women", " men"), (" Women", " people")]
