"""SimHash fingerprints of texts, and a search for all fingerprints within a Hamming radius.

Each pair of neighbouring words votes on every bit of a 64-bit fingerprint, for or against as its own hash has
the bit set, with a weight by the length of the words: short words are common and say little. Texts that share
most of their word pairs agree in most bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """`(text_key, fingerprint)`: one row for each distinct text, with `text_key` = `text_key(text)`.

    A null text counts as empty. A text of one word is fingerprinted by that word. No rows give no rows.
    """
    half = BITS // 2
    bits = [f"if(2 * (v{i % half} {'& 4294967295L' if i < half else '>> 32'}) > total, {1 << i if i < 63 else -(1 << 63)}L, 0L)" for i in range(BITS)]
    bits[63] = bits[63].replace(f"{-(1 << 63)}L", "shiftleft(1L, 63)")
    return _votes_by_row(texts, text).select("text_key", F.expr(" | ".join(bits)).alias("fingerprint")).dropDuplicates(["text_key"])


def count_votes(texts: DataFrame, text: str = "text") -> DataFrame:
    """`(text_key, total, v0, v1, ...)`: the weight of all votes of each distinct text, and of those for each bit.

    `v0` holds the votes for bit 0 in its lower half and those for bit 32 in its upper half, and so on. This holds
    for texts of up to a hundred million words, however many copies there are: one of them counts.
    """
    return _votes_by_row(texts, text).dropDuplicates(["text_key"])


def _votes_by_row(texts: DataFrame, text: str) -> DataFrame:
    """The votes of every row. They are summed where the text lies, so that only sums are shuffled."""
    words = texts.select(text_key(text).alias("text_key"), F.monotonically_increasing_id().alias("row"),
                         F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t\n\x0B\f\r]+").alias("words"))
    pairs = words.select("text_key", "row", "words", F.explode(F.expr("sequence(0, greatest(size(words) - 2, 0))")).alias("i")).select(
        "text_key", "row", F.expr("xxhash64(get(words, i), get(words, i + 1))").alias("h"),
        F.expr("1L + least(7, char_length(get(words, i)) div 2) + least(7, coalesce(char_length(get(words, i + 1)), 0) div 2)").alias("weight"))
    return pairs.groupBy("text_key", "row").agg(
        F.sum("weight").alias("total"), *(F.expr(f"sum((shiftrightunsigned(h, {i}) & 4294967297L) * weight)").alias(f"v{i}") for i in range(BITS // 2))).drop("row")


def text_key(text: str):
    """A 128-bit name for a text; null counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.struct(F.xxhash64(whole), F.xxhash64(F.lit(1), whole))


def within_radius(queries: DataFrame, all_prints: DataFrame, radius: int = 3) -> DataFrame:
    """`(query, fingerprint)`: every distinct value of `all_prints(fingerprint)` within `radius` bits of a query's.

    The bits are cut into `radius` + 2 blocks, so two fingerprints that differ in `radius` bits agree in at
    least two blocks. There is a table for each pair of blocks, permuted to the front as its key; matches in any
    table are confirmed on all bits. A query finds itself if it is in the table. Null fingerprints match nothing.
    """
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in pair) for pair in combinations(range(blocks), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]

    def tables(prints: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key")) for i, mask in enumerate(signed)))
        return (prints.where("fingerprint IS NOT NULL").select("fingerprint").distinct()
                .select(F.col("fingerprint").alias(name), F.explode(keys).alias("at")).select(name, "at.table", "at.key"))

    return (tables(queries, "query").join(tables(all_prints, "found"), ["table", "key"])
            .where(f"bit_count(query ^ found) <= {radius}").select("query", F.col("found").alias("fingerprint")).distinct())


def likeness(a: str, b: str):
    """Share of bits in which two fingerprints agree."""
    return F.expr(f"1 - bit_count({a} ^ {b}) / {BITS}")
