"""Small made-up rows against plain Python versions of the operators, odd rows included."""
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken

from feedlake.llm import bpe, ordering, quality, secrets, sharding, simhash, trees, urls

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_shards_match_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 9}", "x", 7) for i in range(1001)] + [(None, None, None, 7), (5, "big", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, shard int")
    found = sharding.interleaved_shards(docs, 8, ranges=16).collect()
    sizes, mixture = Counter(r.shard for r in found), Counter((r.shard, r.source) for r in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
        assert abs(mixture[shard, "big"] - sum(r[1] == "big" for r in rows) / 8) <= 3
    assert sharding.interleaved_shards(docs.limit(0), 8).count() == 0


def test_byte_tokens_equal_the_library(spark):
    texts = ["Hello, world's 123 ünï  \n\n x", "", None, "a" * 250_000, " " * 5000 + "b", "x" + "\n" * 3000, "word 12 " * 40_000, "日本語 <|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = bpe._encodings(RANKS)[0]
    assert isinstance(plain, tiktoken.Encoding)
    for row in bpe.decode(bpe.encode(docs, RANKS), RANKS).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_weak_parts_need_a_partner(spark):
    # Made-up credentials.
    key, blob = "AKIA" + "ABCDEFGH23456789", "aB3dE5gH7jK9mN1pQ3sT5vW7xY9z"
    texts = {1: f"é id {key} then {blob} end", 2: f"only {blob} here", 3: f"{key}{' .' * 400} {blob}", 4: None, 5: "",
             6: 'Password = "hunter22hunter" token:short api_key: abcdefgh', 7: "f" * 40, 8: f"see https://db.example/x {blob}"}
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [k for k, *_ in found[1]] == ["access", "random"] and texts[1][found[1][1][1]:found[1][1][2]] == blob
    assert found[2] == found[4] == found[5] == [] and [k for k, *_ in found[3]] == ["access"]
    assert [k for k, *_ in found[6]] == ["assign", "assign"] and found[7] == [("hex", 0, 40)] and [k for k, *_ in found[8]] == ["endpoint", "random"]
    clean = {r.doc_id: r.text for r in secrets.redact(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert clean[1] == "é id [secret] then [secret] end" and clean[2] == texts[2] and clean[4] is None and clean[7] == "[secret]"


def test_longest_url_rule_wins(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("org", "/pri", "block")]
    pages = ["http://www.example.com/en/1?q", "https://a.EXAMPLE.com/en/2", "http://example.com", "http://example.com/EN/", "x.net/es/", "http://b.net/es/#a",
             None, "", "http://c.org/private", "http://notexample.com/en/", "a://b://com/x"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(pages)] * 2, "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")

    def brute(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    found = urls.filter_urls(df, table).collect()
    assert len(found) == 2 * len(pages) and all((r.host, r.path, r.rule, r.verdict) == brute(r.url) for r in found)
    assert urls.filter_urls(df, table.limit(0)).where("rule IS NOT NULL").count() == 0


def test_urls_with_very_many_parts(spark):
    table = spark.createDataFrame([("net", "/a/", "block"), ("b.net", "/", "allow")], "host string, path string, verdict string")
    pages = [("http://x.net" + "/a" * 100_000, "net/a/"), ("http://" + "a." * 50_000 + "b.net/", "b.net/"), ("http://" + "/" * 100_000, None)]
    found = urls.filter_urls(spark.createDataFrame([(u, r) for u, r in pages], "url string, want string"), table).collect()
    assert len(found) == 3 and all(r.rule == r.want for r in found)


def test_rows_are_redacted_by_their_own_text(spark):
    # Made-up credentials.
    key = "AKIA" + "ABCDEFGH23456789"
    rows = [(1, f"first {key} end"), (1, f"a longer beginning, then {key}"), (1, "clean text of the same id"), (None, f"no id {key}"), (None, None), (2, f"first {key} end")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string")
    assert sorted(map(str, secrets.redact(docs).collect())) == sorted(map(str, spark.createDataFrame(
        [(i, t and t.replace(key, "[secret]"), "x") for i, t in rows], docs.schema).collect()))


def test_fingerprints_and_radius_search(spark):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(-2**63, 2**63 - 1, 40)]
    near = [b ^ sum(1 << int(i) for i in rng.choice(63, k, replace=False)) for b in base for k in (1, 2, 3, 4)]
    table = spark.createDataFrame([(x,) for x in [*base, *near, None]], "fingerprint long")
    found = {tuple(r) for r in simhash.within_radius(table.limit(40), table, 3).collect()}
    assert found == {(a, b) for a in base for b in {*base, *near} if ((a ^ b) % 2**64).bit_count() <= 3}
    texts = spark.createDataFrame([("a b c d",), ("a b  c\nd",), (None,), ("",), ("one",)], "text string")
    prints = simhash.fingerprints(texts).select("fingerprint").collect()
    assert len(prints) == 4 and len({r[0] for r in prints}) == 3


def test_next_row_over_ranges(spark):
    keys = [5, 1, 9, 100, 42, 7, 300]
    df = spark.createDataFrame([(k, f"t{k}") for k in keys], "k long, t string")
    found = {r.k: (r.next_k, r.next_t) for r in ordering.with_next(df, "k", "t", pieces=4).collect()}
    ring = sorted(keys)
    assert found == {a: (b, f"t{b}") for a, b in zip(ring, ring[1:] + ring[:1])}


def test_trees_learn_and_score_odd_texts(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(3000, 5))
    labels = ((rows[:, 1] > 0) ^ (rows[:, 3] > 0.5)).astype(float)
    model = trees.fit(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.95
    docs = spark.createDataFrame([(i, ("good plain words here. " if i % 2 else "%%% ### @@@ ") * (i % 7 + 1)) for i in range(200)] + [(900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(900, None)], "doc_id long, quality int")
    scored = quality.score(docs, quality.train(docs, marks)).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id < 200) and all(0 <= r.score <= 1 for r in scored)


def test_copies_of_a_text_vote_once(spark):
    texts = spark.createDataFrame([("a few plain words",)] * 5 + [("other words",)], "text string")
    votes = simhash.count_votes(texts).drop("text_key")
    assert sorted(votes.collect()) == sorted(simhash.count_votes(texts.distinct()).drop("text_key").collect())


def test_long_secrets_are_found_whole(spark):
    # Made-up credentials.
    key, blob, name = "AKIA" + "ABCDEFGH23456789", "aB3dE5gH7jK9mN1pQ3sT5vW7xY9z" * 40, "user=" + "ab.cd" * 50
    text = f"id {key} then {blob} for {name} end"
    docs = spark.createDataFrame([(1, text), (2, f"only {blob}")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in secrets.redact(docs).collect()} == {1: "id [secret] then [secret] for [secret] end", 2: f"only {blob}"}


def test_late_repetition_reaches_the_statistics():
    fresh = [f"w{i}" for i in range(100)]
    early, late = quality.statistics(pa.array([" ".join(fresh), " ".join(fresh + ["again"] * 300)]))[:, -4]
    assert early == 1 and late == (100 + 3) / 400
