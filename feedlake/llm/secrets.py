"""Secret scan that links the parts of a credential: identifiers, secrets and endpoints that stand together.

Strong patterns report on their own. Weak candidates (random-looking words, endpoints, account names) mean
little alone and are common in clean text; they are reported only where a complementary part lies in the same
scope, a stretch of text around them. The parts are found in one pass over the texts. Linking is an interval
join on the few parts: scopes are cut into cells as wide as the reach, and each cell keeps only its outermost
parts of each role, so a text with very many parts costs no more than its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.prefilter import mark_likely

REACH = 300  # characters between two parts of one credential
COPY_SHARES = 16  # tasks that the copies of one text are dealt over

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "identifier", "random", "endpoint"]
STRONG = KINDS[:3]
# The role a kind plays in a credential. A weak part needs one of another role nearby.
ROLES = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_IDENTIFIER = re.compile(r"""\b(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.IGNORECASE | re.ASCII)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/_-]{24,}+={0,2}+(?![A-Za-z0-9+/=_-])", re.ASCII)
_ENDPOINT = re.compile(r"""\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""", re.ASCII)

PARTS = "array<struct<kind:int,start:long,end:long>>"


def _looks_random(word: str) -> bool:
    """Letters of both cases and digits, spread as widely as chance would: not a word, path or number."""
    if not (re.search("[0-9]", word) and re.search("[a-z]", word) and re.search("[A-Z]", word)):
        return False
    return -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values()) >= 3.5


def find_parts(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every strong span and weak candidate of one text, in code points."""
    found = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(2, *m.span()) for m in _HEX.finditer(text)]
    if any(hint in lowered for hint in ("user", "login", "account", "client_id")):
        found += [(3, *m.span()) for m in _IDENTIFIER.finditer(text)]
    found += [(4, *m.span()) for m in _RANDOM.finditer(text) if _looks_random(m[0])]
    if "://" in text:
        found += [(5, *m.span()) for m in _ENDPOINT.finditer(text)]
    return sorted(found, key=lambda part: (part[1], part[0]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        parts = [[dict(zip(("kind", "start", "end"), part)) for part in find_parts(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(parts, kind)], ["doc_id", "row", "text_key", "parts"])


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """`(doc_id, spans)` of every row of `docs(doc_id, text)`: an array of kind, start and end (exclusive).

    `spans` are in order of start, then kind, and empty for a null, empty or clean text. Positions are code
    points. A weak part is reported if a part of another role begins or ends within `reach` characters.
    Every row is judged by its own text, also where several have one doc_id or none. Other columns are
    ignored; no rows give no rows.
    """
    return _spans_by_row(docs, reach).select("doc_id", "spans")


def _text_key():
    return F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def _spans_by_row(docs: DataFrame, reach: int) -> DataFrame:
    """`(doc_id, text_key, spans)` of every row."""
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _text_key().alias("text_key"), "text")
    found = rows.mapInArrow(_scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, text_key string, parts {PARTS}")
    found = found.checkpoint()
    weak = f"exists(parts, p -> p.kind >= {len(STRONG)})"
    roles = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (i, ROLES[kind])))
    parts = (found.where(weak).where("size(parts) > 1").select("row", F.explode("parts").alias("part"))
             .withColumn("role", roles[F.col("part.kind")]))
    cell = lambda place: F.floor(F.col(place) / reach)
    ends = parts.select("row", "role", F.explode(F.array("part.start", "part.end")).alias("place"))
    cells = (ends.groupBy("row", "role", cell("place").alias("cell")).agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .withColumn("cell", F.explode(F.expr("sequence(cell - 1, cell + 1)"))).withColumnRenamed("role", "other"))
    asked = parts.where(F.col("part.kind") >= len(STRONG)).withColumn("place", F.explode(F.array("part.start", "part.end"))).withColumn("cell", cell("place"))
    near = F.expr(f"role <> other AND (abs(first - place) <= {reach} OR abs(last - place) <= {reach} OR place BETWEEN first AND last)")
    linked = asked.join(cells, ["row", "cell"]).where(near).groupBy("row").agg(F.collect_set("part").alias("linked"))
    kinds = F.array(*map(F.lit, KINDS))
    return found.join(linked, "row", "left").select("doc_id", "text_key", F.transform(
        F.filter("parts", lambda p: (p.kind < len(STRONG)) | F.coalesce(F.array_contains("linked", p), F.lit(False))),
        lambda p: F.struct(F.get(kinds, p.kind).alias("kind"), p.start.alias("start"), p.end.alias("end"))).alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]", reach: int = REACH) -> DataFrame:
    """The same rows with every reported span of `text` replaced by `mark`; clean texts stay as they are.

    Endpoints stay: they are reported as context of a secret, not as one. Spans meet their texts by the text itself, so
    rows without an id, or with another's, are redacted like any. Only texts that may hold a secret are shuffled.
    """
    spans = _spans_by_row(docs, reach).select(F.col("text_key").alias("_key"), F.expr("filter(spans, s -> s.kind <> 'endpoint')").alias("_spans"))
    spans = spans.where("size(_spans) > 0").dropDuplicates(["_key"]).checkpoint()
    marked = mark_likely(docs.withColumn("_key", _text_key()), spans, "_key", "_likely")
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("done"))

    def cut(done, span):
        before = F.substring("text", (done.done + 1).cast("int"), F.greatest(span.start - done.done, F.lit(0)).cast("int"))
        new = F.concat(done.text, before, F.when(span.start >= done.done, F.lit(mark)).otherwise(F.lit("")))
        return F.struct(new.alias("text"), F.greatest(span.end, done.done).alias("done"))

    clean = F.aggregate("_spans", start, cut, lambda done: F.concat(done.text, F.expr("''"), F.substring(F.col("text"), (done.done + 1).cast("int"), F.length("text"))))
    # Copies of one text are dealt over several tasks.
    held = marked.where("_likely").withColumn("_deal", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_SHARES)).cast("int"))
    spans = spans.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(COPY_SHARES - 1))))
    held = held.join(spans, ["_key", "_deal"], "left").withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean))
    return marked.where("NOT _likely").select(*docs.columns).union(held.select(*docs.columns))
