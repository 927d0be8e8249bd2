import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedlake.llm import packing
from feedlake.session import work_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts with white space, scripts and marks that are easy to cut wrongly.
TEXTS = ["The cat, the CAT. it's", "", None, "Élan vital: ÀÉ été naïve.", "a<|endoftext|>B <|ENDOFTEXT|>", "x y z \x1cq\x85w",
         "U.S.A. 3.14, 1,000 ... ?!., İstanbul ΣΑΣ ΟΔΟΣ", "word " * 3000, "\t\n  lone \x0b", "don't. we'll, 'S", "日本語 テキスト。", "ªº µm ß ẞ ﬁ", "\x00 nul\x00"]


@pytest.mark.parametrize("width", [1, 7, 8, 16, 17, 31])
def test_any_run_unpacks_alone(width):
    ids = np.random.default_rng(width).integers(0, 2 ** width, 70_001)
    data = packing.pack(ids, width)
    assert len(data) == (len(ids) * width + 7) // 8
    for start, count in [(0, len(ids)), (3, 0), (65_530, 20), (70_000, 1)]:
        assert (packing.unpack(data, width, start, count) == ids[start:start + count]).all()


def test_words_give_the_ids_of_whole_texts(small_dir):
    import pyarrow.parquet as pq

    texts = TEXTS + pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    plain = Tokenizer.from_file(VOCABULARY)
    found = packing._words(VOCABULARY).encode(pa.array(texts))
    for text, ids in zip(texts, found, strict=True):
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_store_keeps_order_and_starts(spark):
    rows = [(i * 7 % 101, TEXTS[i % len(TEXTS)], "x") for i in range(101)] + [(5, TEXTS[0], "x")]
    path = work_dir(spark, "test-tokens")
    packing.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start string"), path, VOCABULARY, end_id=1, pieces=7)
    found = packing.read_tokens(spark, path).orderBy("start").collect()
    plain, start = Tokenizer.from_file(VOCABULARY), 0
    assert [r.doc_id for r in found] == sorted(r[0] for r in rows)
    for row in found:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids[-1] == 1 and row.start == start and row.n_tokens == len(ids)
        assert ids[:-1] in [plain.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows if i == row.doc_id]
        start += len(ids)
    assert [x.tolist() for x in packing.read_document(spark, path, 8)] == [np.frombuffer(r.token_ids, "<u4").tolist() for r in found if r.doc_id == 8]


def test_empty_table(spark):
    path = work_dir(spark, "test-tokens")
    packing.write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, VOCABULARY, end_id=1)
    assert packing.read_tokens(spark, path).count() == 0
