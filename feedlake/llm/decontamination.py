"""Benchmark decontamination that also finds questions whose numbers, names or units were changed.

Texts are put in a canonical form in which numbers, capitalised names and units of measure are typed
placeholders, one for each run of the same type. Windows of canonical words meet those of the benchmark in a hash
join. Windows that stand in one stretch of a document and belong to one item are then judged together, also where
words were put in or left out between them: enough of the item must be there, and its slots must be filled
consistently, one value of the item for one value of the document. An excerpt of some length is a leak, however
small its part of the item is. All this is done in two forms of the texts, as written and in lower case without
names, as a copy may have other capitals; a match in either form is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 5
SHARE = 0.5  # of an item's windows that a stretch of a document must hold
RUN = 9  # neighbouring windows, 13 words in a row, that are a leak whatever the item's length
BROADCAST_ROWS = 500_000  # windows of a benchmark that every executor may hold: some 20 MB

# Words that, after a number, are units of measure.
UNITS = ("percent cents dollars euros pounds seconds minutes hours days weeks months years mm cm m km inches feet yards miles "
         "mg g kg grams kilograms tons ml l liters litres gallons kmh mph").split()


def template_windows(rows: DataFrame, text: str = "text") -> DataFrame:
    """Replace `text` by one row for each window of each form: `form`, `place` from 0, `h` of its canonical words, `slot` and `n_windows`.

    `slot` is a hash of the first word as written if it is a placeholder, else null. Punctuation is white space.
    Neighbouring numbers are one word, and so are neighbouring names: 12.50 takes the place of 12.
    Null texts and those of fewer than `WINDOW` words have no windows.
    """
    others = [c for c in rows.columns if c != text]
    plain = F.trim(F.regexp_replace(F.col(text), r"[^\p{L}\p{N}]+", " "))
    joined = F.regexp_replace(plain, r"(?<!\S)(\p{N}\S*) (?=\p{N})", "$1_")
    numbers = F.regexp_replace("plain", r"(?<!\S)\p{N}\S*", "#number")
    units = F.regexp_replace(numbers, rf"#number (?i:{'|'.join(UNITS)})(?!\S)", "#number #unit")
    named, typed = (F.regexp_replace(c, r"(?<!\S)(\p{Lu}\S*) (?=\p{Lu})", "$1_") for c in ("plain", "typed"))
    names = F.regexp_replace(typed, r"(?<!\S)\p{Lu}\S*", "#name")
    forms = F.array(F.struct(F.lit(0).alias("form"), named.alias("written"), F.lower(names).alias("canonical")),
                    F.struct(F.lit(1).alias("form"), F.lower("plain").alias("written"), F.lower("typed").alias("canonical")))
    words = (rows.select(*others, joined.alias("plain")).select(*others, "plain", units.alias("typed")).select(*others, F.explode(forms).alias("x"))
             .select(*others, "x.form", F.split("x.written", " ").alias("written"), F.split("x.canonical", " ").alias("canonical"))
             .where(F.size("written") >= WINDOW))
    window = ", ".join(f"canonical[place + {i}]" for i in range(WINDOW))
    return words.select(*others, "form", "written", "canonical", F.explode(F.expr(f"sequence(0, size(written) - {WINDOW})")).alias("place")).select(
        *others, "form", "place", F.expr(f"xxhash64(form, {window})").alias("h"),
        F.expr("if(startswith(canonical[place], '#'), xxhash64(written[place]), null)").alias("slot"), F.expr(f"size(written) - {WINDOW - 1}").alias("n_windows"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """`(doc_id, item_id, share)`: every item of `benchmark(item_id, text)` that a text of `docs` holds.

    `share` of the result: how much of the item's windows stand in one stretch of the document, which may have as
    many words more or fewer than the item as the item has windows. It is below the argument `share` where only
    `RUN` neighbouring windows or more were found. Of a document's slots one in five may break the
    one-to-one match of values. Items of fewer than `WINDOW` words are too short to tell from chance and are never
    found. Rows that repeat a doc_id or an item_id count together. Other columns are ignored; an empty table on
    either side gives no rows.
    """
    items = template_windows(benchmark.select("item_id", "text")).select(
        "item_id", "h", F.col("place").alias("item_place"), F.col("slot").alias("item_slot"), F.col("n_windows").alias("item_windows")).checkpoint()
    if items.count() <= BROADCAST_ROWS:
        items = F.broadcast(items)
    met = template_windows(docs.select("doc_id", "text")).drop("n_windows").join(items, "h")
    # Stretches overlap by half, so that windows whose offsets differ by up to `item_windows` share one.
    stretch = F.floor((F.col("place") - F.col("item_place")) / F.col("item_windows"))
    found = (met.withColumn("stretch", F.explode(F.array(stretch - 1, stretch))).groupBy("doc_id", "item_id", "form", "stretch").agg(
        F.max("item_windows").alias("n"), F.collect_set(F.struct("item_place", "place", "item_slot", "slot")).alias("found"))
        .where(F.size("found") >= F.least(share * F.col("n"), F.lit(RUN))).select("doc_id", "item_id", "form", "stretch", "n", F.explode("found").alias("at"))
        .select("doc_id", "item_id", "form", "stretch", "n", "at", (F.col("at.place") - F.col("at.item_place")).alias("shift")))
    line = Window.partitionBy("doc_id", "item_id", "form", "stretch", "shift").orderBy("at.item_place")
    slots = F.collect_set(F.when(F.col("at.slot").isNotNull(), F.struct("at.item_slot", "at.slot"))).alias("slots")
    runs = found.withColumn("run", F.col("at.item_place") - F.dense_rank().over(line)).groupBy("doc_id", "item_id", "form", "stretch", "shift", "run").agg(
        F.max("n").alias("n"), F.collect_set("at").alias("found"), F.size(F.collect_set("at.item_place")).alias("length"), slots)
    excerpt = F.when((F.col("length") >= RUN) & _consistent("slots"), F.col("length") / F.col("n"))
    # A window that stands in several places counts in the longest run.
    chosen = (runs.select("doc_id", "item_id", "form", "stretch", "shift", "n", "length", excerpt.alias("excerpt"), F.explode("found").alias("at"))
              .groupBy("doc_id", "item_id", "form", "stretch", "at.item_place").agg(
                  F.max("n").alias("n"), F.max("excerpt").alias("excerpt"), F.max_by("at", F.struct("length", "shift")).alias("at")))
    judged = chosen.groupBy("doc_id", "item_id", "form", "stretch").agg(
        (F.size(F.collect_set("at.place")) / F.max("n")).alias("share"), F.max("excerpt").alias("excerpt"), slots)
    whole = F.when((F.col("share") >= share) & _consistent("slots"), F.col("share"))
    return (judged.select("doc_id", "item_id", F.greatest(whole, "excerpt").alias("share")).where("share IS NOT NULL")
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))


def _consistent(slots: str):
    """Whether at most one in five of the pairs of values breaks their one-to-one match."""
    values = F.least(F.size(F.array_distinct(f"{slots}.item_slot")), F.size(F.array_distinct(f"{slots}.slot")))
    return (F.size(slots) - values) * 5 <= F.size(slots)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """The rows of `docs` that hold no item of the benchmark."""
    return docs.join(find_leaks(docs, benchmark, share).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
