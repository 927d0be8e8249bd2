"""The corpus jobs as functions of (spark, folder of stored tables), each over its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import bpe, codebooks, decontamination, infill, jaccard, ordering, packing, passages, quality, secrets, sharding, simhash, toxicity, urls
from feedlake.llm.totals import with_total
from feedlake.session import work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles, to keep one of each."""
    return jaccard.similarity_groups(_table(spark, base_dir, "documents"), size=3, percent=90)


def mixed_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of the corpus with equal row counts, each with the whole corpus's mixture of sources."""
    sizes = _table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.interleaved_shards(sizes, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level token ids of every document, decoded again, as counts and digests that can be compared."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode(_table(spark, base_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return bpe.decode(tokens, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts of each strong kind, and all spans with their linked weak parts."""
    found = secrets.find_secrets(_table(spark, base_dir, "documents"))
    strong = ", ".join(f"'{kind}'" for kind in secrets.STRONG)
    found = found.withColumn("strong", F.expr(f"filter(spans, s -> s.kind IN ({strong}))"))
    line = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in secrets.STRONG),
        F.sha2(F.expr(line.format("strong")), 256).alias("base_sha256"), F.expr(line.format("spans")).alias("spans"))


# Sites whose pages are kept or left out; the longest rule that fits a URL decides.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each crawled page's address may enter the corpus, and the rule that says so."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return urls.filter_urls(_table(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is never trained on, to measure the model."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.train(docs, _table(spark, base_dir, "labels").where(~held_out))
    return quality.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, written to a bit-packed store in document order and read back from it."""
    path = work_dir(spark, "tokens")
    packing.write_tokens(_table(spark, base_dir, "documents").select("doc_id", "text"), path,
                         os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return packing.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well fingerprints tell an edited text from another one, and near copies of a hundredth of the texts.

    The edited text has its last quarter replaced by the beginning of the next document's text.
    """
    docs = _table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = ordering.with_next(docs, "doc_id", "text").withColumn("n_chars", F.char_length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")), F.substring("next_text", F.lit(1), quarter))
    docs = docs.select("doc_id", "next_doc_id", "n_chars", F.explode(F.array(F.struct(F.lit(0).alias("edit"), "text"), F.struct(F.lit(1).alias("edit"), edited.alias("text")))).alias("x")).select(
        "doc_id", "next_doc_id", "n_chars", "x.*")
    texts = docs.select("doc_id", "next_doc_id", "n_chars", "edit", simhash.text_key("text").alias("text_key"), F.sha2("text", 256).alias("sha256"), "text")
    prints = simhash.fingerprints(texts)
    named = texts.drop("text").join(prints, "text_key").groupBy("doc_id", "next_doc_id", "n_chars").agg(
        F.max(F.expr("if(edit = 1, sha256, null)")).alias("edited_sha256"), F.max(F.expr("if(edit = 0, fingerprint, null)")).alias("own"),
        F.max(F.expr("if(edit = 1, fingerprint, null)")).alias("edited")).checkpoint()
    following = named.select(F.col("doc_id").alias("next_doc_id"), F.col("own").alias("following"))
    sizes = named.groupBy(F.col("own").alias("fingerprint")).agg(F.count("*").alias("n"))
    asked = named.where("doc_id % 100 = 0").select(F.col("own").alias("fingerprint"))
    near = simhash.within_radius(asked, sizes).join(sizes, "fingerprint").groupBy(F.col("query").alias("own")).agg((F.sum("n") - 1).alias("near"))
    text = "lpad(lower(hex({})), 16, '0')".format
    return named.join(following, "next_doc_id").join(near, "own", "left").select(
        "doc_id", "n_chars", "edited_sha256", F.expr(text("own")).alias("fingerprint"), F.expr(text("edited")).alias("edited_fingerprint"),
        simhash.likeness("own", "edited").alias("near_edited"), simhash.likeness("own", "following").alias("near_next"),
        F.expr("if(doc_id % 100 = 0, near, null)").alias("n_near"))


def recurring_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without its passages of 35 words or more that also stand elsewhere, as counts and a digest."""
    kept = passages.remove_recurring(_table(spark, base_dir, "documents"), size=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, as written or with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with what they lose by vector and by label."""
    codes, books = codebooks.compress(_table(spark, base_dir, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    numbers = ",".join(str(x) for x in books.ravel().tolist())
    return with_total(codes, "label", "error", "label_error").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def infilling_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document rearranged for training a model to fill gaps, as digests of the new text and of the original restored from it."""
    found = infill.digests(infill.new_texts_in_pieces(_table(spark, base_dir, "documents")))
    return found.withColumnRenamed("n_units", "n")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is never trained on, to measure the model."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, _table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
