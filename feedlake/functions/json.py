"""Column functions over JSON documents.

A document is parsed once into a Spark ``VARIANT`` and opened one level at a time as
``MAP<STRING,VARIANT>``; every function here is a built-in expression, so it runs inside
the JVM on the executors, on batch and streaming input alike.

Number spelling: the variant encoding normalises numbers (``1.50`` reads back as ``1.5``,
``100.0`` as ``100``), yet typed casts must see the producer's own text. So before the one
parse, every number token is rewritten as a string holding ``NUMBER_MARK`` and its exact
spelling. ``text_of`` removes the mark, ``canonical`` writes such strings back as bare
numbers, and validity is unchanged because only tokens that are valid JSON numbers are
rewritten (``01`` becomes two adjacent strings and still fails). A real string that starts
with the private-use character U+E000 would read as a number; producers do not send one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT = "map<string,variant>"
ARRAY = "array<variant>"

# A JSON string literal, escapes included (possessive, so long texts never backtrack).
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# One JSON number token, exactly as the grammar allows it (no leading zeros).
JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Marks a string that holds a number's original spelling.
NUMBER_MARK = "\ue000"
_MARKED_NUMBER = '"' + NUMBER_MARK + '([^"]*+)"'
# Each match consumes everything up to the next number token outside a string literal.
_QUOTE_NUMBERS = r"\G([^\"\d-]*+(?:" + JSON_STRING + r"[^\"\d-]*+)*+)(" + JSON_NUMBER + r")(?![ \t\r\n]*:)"
# Stands after a value while it is parsed, to tell that nothing else followed it.
_END = "\ue001"
# Null-valued members (key, ":null", optional comma); other string literals are kept whole.
_DROP_NULL_MEMBERS = JSON_STRING + r":null,?|(" + JSON_STRING + ")"
# A comma left dangling before a closing brace by the step above.
_DROP_DANGLING_COMMAS = "(" + JSON_STRING + r")|,(?=\})"


def utf8_text(payload: Column) -> Column:
    """Message bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def quote_numbers(text: Column) -> Column:
    """Rewrite JSON text so each number token becomes a marked string of its exact spelling."""
    return F.regexp_replace(text, _QUOTE_NUMBERS, '$1"' + NUMBER_MARK + '$2"')


def unquote_numbers(json_text: Column) -> Column:
    """Write marked number strings back as bare numbers (inverse of ``quote_numbers``)."""
    return F.regexp_replace(json_text, _MARKED_NUMBER, "$1")


def strip_nulls_text(text: Column) -> Column:
    """Remove null-valued object members at every depth of compact JSON text.

    Null array elements stay and objects emptied by the removal stay as ``{}``.
    The input must be compact (as ``to_json`` writes it).
    """
    once = F.regexp_replace(text, _DROP_NULL_MEMBERS, "$1")
    return F.regexp_replace(once, _DROP_DANGLING_COMMAS, "$1")


def parse(text: Column) -> Column:
    """Strict parse to VARIANT; null for invalid text. Surrounding JSON white space is allowed."""
    return F.try_parse_json(text)


def parse_value(text: Column) -> Column:
    """Strict parse of exactly one JSON value, numbers marked; null for invalid text.

    The parser stops after the first value it finds, so the text is parsed as the first of two list
    elements; anything that follows the value breaks the list or adds to it.
    """
    framed = parse(F.concat(F.lit("["), quote_numbers(text), F.lit(f',"{_END}"]'))).try_cast(ARRAY)
    return let(framed, lambda a: F.when((F.size(a) == 2) & (F.get(a, F.lit(1)).try_cast("string") == _END), F.get(a, F.lit(0))))


def parse_object(text: Column) -> Column:
    """Parse text that must be one JSON object; returns ``MAP<STRING,VARIANT>`` or null.

    Bare keys, single quotes, a byte-order mark, truncation and any other top-level
    kind give null. Text after the closing brace is refused as well.
    """
    return parse_value(text).try_cast(OBJECT)


def parse_array(text: Column) -> Column:
    """Parse text that must be one JSON array; returns ``ARRAY<VARIANT>`` or null."""
    return parse_value(text).try_cast(ARRAY)


def as_object(v: Column) -> Column:
    """The value opened as a map when it is an object, else null."""
    return v.try_cast(OBJECT)


def as_array(v: Column) -> Column:
    """The value opened as an array when it is an array, else null."""
    return v.try_cast(ARRAY)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Keeps plans small when an intermediate result is used several times: the expression
    appears once in the plan instead of once per use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def is_present(v: Column) -> Column:
    """True when the member exists (its value may be JSON null)."""
    return v.isNotNull()


def is_json_null(v: Column) -> Column:
    """True for a JSON null; false for a missing member."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(as_object(v).isNotNull() & v.isNotNull(), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(as_array(v).isNotNull() & v.isNotNull(), F.lit(False))


def is_primitive(v: Column) -> Column:
    """String, number or boolean (not null, object or array)."""
    return v.isNotNull() & ~is_json_null(v) & ~is_object(v) & ~is_array(v)


def text_of(v: Column, bind: bool = True) -> Column:
    """Text of a primitive: a string's content, a number's own spelling, ``true``/``false``.

    Null for a missing member, JSON null, an object or an array. ``bind=False`` skips the
    ``let`` binding, for inputs that are plain column references.
    """

    def body(x):
        s = x.try_cast("string")
        unmarked = F.when(s.startswith(NUMBER_MARK), F.substring(s, 2, 1 << 30)).otherwise(s)
        return F.when(is_primitive(x), unmarked)

    if not bind:
        return body(v)
    return let(v, body)


def is_number(v: Column) -> Column:
    """True for a JSON number."""
    return F.coalesce(v.try_cast("string").startswith(NUMBER_MARK) & ~is_object(v) & ~is_array(v), F.lit(False))


def member(m: Column, key: str) -> Column:
    """Member ``key`` of an opened object (null when missing or when ``m`` is null)."""
    return F.try_element_at(m, F.lit(key))


def has_key(m: Column, key: str) -> Column:
    """True when the opened object has the key (any value); false for a null map."""
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def drop_keys(m: Column, *keys: str) -> Column:
    """The map without the given keys."""
    ks = list(keys)
    return F.map_filter(m, lambda k, _v: ~k.isin(ks))


def put(m: Column, key: str, value: Column) -> Column:
    """Set ``key`` to ``value`` (a VARIANT; SQL null is written as JSON null)."""
    return F.map_concat(drop_keys(m, key), F.create_map(F.lit(key), value))


def to_variant(m: Column) -> Column:
    """Close an opened object (or array, or struct) back into one VARIANT value."""
    return F.to_variant_object(m)


def string_variant(s: Column) -> Column:
    """A JSON string value holding the text ``s`` (null text gives SQL null)."""
    return s.cast("variant")


def canonical(v: Column) -> Column:
    """Canonical JSON text of a value: keys sorted at every depth, numbers as sent."""
    return unquote_numbers(F.to_json(v))


def canonical_object(m: Column) -> Column:
    """Canonical JSON text of an opened object."""
    return unquote_numbers(F.to_json(to_variant(m)))


def strip_nulls_object(m: Column) -> Column:
    """An opened object with null-valued members removed at every depth.

    Null array elements stay and emptied objects stay as ``{}``.
    """
    return parse(strip_nulls_text(F.to_json(m))).try_cast(OBJECT)


def strip_nulls_value(v: Column) -> Column:
    """A VARIANT value with null-valued object members removed at every depth."""
    return parse(strip_nulls_text(F.to_json(v)))
