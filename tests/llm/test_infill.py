"""New texts with the middle at the end, against a plain Python version on made-up texts."""
import hashlib
import re

from feedlake.llm import infill


def plain_version(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_new_texts_and_digests(spark, monkeypatch):
    monkeypatch.setattr(infill, "PIECE_UNITS", 5)
    texts = ["", None, "one", "héllo wörld, 日本語 x\n\n🙂 end", "has <M> inside", "<", "a<", "ab " * 400, "x" * 3000, "<P", "P> <S"] * 12
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(3, "another text of one id", 1, "x"), (3, "another text of one id", 1, "x"), (None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, form string").repartition(5)
    want = sorted((str(i), *plain_version("" if i is None else i, t or "")) for i, t, *_ in rows)
    pieces = infill.new_texts_in_pieces(docs)
    found = infill.new_texts(pieces).collect()
    assert sorted((str(r.doc_id), r.n_units, r.form, r.prefix_chars, r.middle_chars, r.text) for r in found) == want
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    outputs = sorted((str(r.doc_id), r.output_sha256, r.restored_sha256) for r in infill.digests(pieces).collect())
    assert outputs == sorted((str(i), digest(plain_version("" if i is None else i, t or "")[-1]), digest(t or "")) for i, t, *_ in rows)
    assert infill.digests(infill.new_texts_in_pieces(docs.limit(0))).count() == 0
