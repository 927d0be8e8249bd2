"""Schema conformance and routing of JSON documents onto a typed target table.

``conform`` projects an opened document (``MAP<STRING,VARIANT>``) onto a target field tree
and reports what failed, as columns of the same row:

* ``row``           the typed struct of the target's columns;
* ``fatal``         a record or list that cannot be loaded (the row is rejected);
* ``error_fields``  bare keys of soft failures at any depth, sorted, repeats kept;
* ``set_columns``   how many top-level columns were given (a failed cast still counts).

Outcomes by target and JSON value (missing keys are always silent):

=====================  ========  ======  =========  ==========  ==============
target                 ``null``  scalar  object     array       other
=====================  ========  ======  =========  ==========  ==============
scalar                 soft      cast    soft       soft        --
record                 fatal     fatal   recurse    fatal       --
repeated               fatal     fatal   fatal      per element --
scalar-list element    soft      cast    soft       soft; one-element arrays unwrap
record-list element    fatal     fatal   recurse    fatal       --
=====================  ========  ======  =========  ==========  ==============

With a mapping (source key to column), keys are renamed at every depth and unmapped keys
vanish; a mapped key whose column is not at that level is a soft error under the source
key; when several keys of one object map to one column, the one listed later that is
present wins and the others are ignored. Without a mapping a key that is not a field at
its level is a soft error, which exposes schema drift. Names are case-sensitive.

Everything is one projection of built-in expressions; intermediate values are bound once
with ``let`` so the plan stays linear in the size of the schema.

``route`` then gives each row one status: ``Schema Mismatch`` (fatal), ``Type cast Error``
(soft errors; the row is still written), ``Invalid Record`` (no errors and at most one
top-level column set) or ``clean``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import coerce, timestamps
from feedlake.functions import json as J
from feedlake.functions.json import let
from feedlake.sources.schemas import Field, spark_type

STATUS_CLEAN = "clean"
STATUS_TYPE_CAST = "Type cast Error"
STATUS_INVALID = "Invalid Record"
STATUS_MISMATCH = "Schema Mismatch"
# Text of a type-cast error, followed by two spaces and the failing keys.
TYPE_CAST_MESSAGE = "Type cast failed for:"
# Text of an invalid record, with the mapping size and the number of top-level fields.
INVALID_RECORD_MESSAGE = "No rows parsed. Properties amount: {p}, fields amount: {f}"

def _no_errors() -> Column:
    return F.array().cast("array<string>")


@dataclass(frozen=True)
class Mapping:
    """A flat source-key to column mapping, in listing order (later entries win ties)."""

    pairs: tuple[tuple[str, str], ...]

    @property
    def keys(self) -> list[str]:
        return [k for k, _ in self.pairs]

    def sources_of(self, column: str) -> list[str]:
        return [k for k, c in self.pairs if c == column]

    def __len__(self) -> int:
        return len(self.pairs)


_TIME_TYPES = ("TIMESTAMP", "DATE")


def _level(m: Column, fields: tuple[Field, ...], mapping: Mapping | None) -> Column:
    """Conform one object inside a list. Returns STRUCT<v, e ARRAY<STRING>, f BOOLEAN>."""
    results = {}
    for fld in fields:
        keys = mapping.sources_of(fld.name) if mapping is not None else [fld.name]
        if not keys:
            continue
        # The winning source key: the last listed key that is present.
        winner_key = F.coalesce(*[F.when(J.has_key(m, k), F.lit(k)) for k in reversed(keys)])
        winner_val = F.coalesce(*[F.when(J.has_key(m, k), J.member(m, k)) for k in reversed(keys)])
        results[fld.name] = let(F.struct(winner_key.alias("k"), winner_val.alias("v")), _field_body(fld, mapping))

    def assemble(found: Column) -> Column:
        values, errors, fatal = [], [_unknown_keys(m, fields, mapping)], F.lit(False)
        for fld in fields:
            if fld.name in results:
                values.append(found[fld.name]["v"].alias(fld.name))
                errors.append(found[fld.name]["e"])
                fatal = fatal | found[fld.name]["f"]
            else:
                values.append(F.lit(None).cast(spark_type(fld)).alias(fld.name))
        return F.struct(F.struct(*values).alias("v"), F.concat(*errors).alias("e"), fatal.alias("f"))

    # Bound once: each result is used three times.
    return let(F.struct(*(result.alias(name) for name, result in results.items())), assemble)


# How the usual values of a type stand in the JSON text of an opened document: those that a plain cast reads right.
_USUAL_VALUES = {
    "STRING": f"(?:{J.JSON_STRING}|true|false)",
    "INTEGER": f'"{J.NUMBER_MARK}?[+-]?[0-9]{{1,18}}"',
    "NUMERIC": f'"{J.NUMBER_MARK}?[+-]?[0-9]{{1,20}}(?:\\.[0-9]{{0,9}})?(?:[eE]\\+?0?[0-9])?"',
}


def _usual_element(e: Column, fields: tuple[Field, ...], mapping: Mapping | None, otherwise) -> Column:
    """The result of ``_level`` for a list element; ``otherwise(e)`` gives it for all but the usual ones.

    In the usual element every known member has a value of its column's type. One look at its text tells so, and plain
    casts then read it.
    """
    sources = {f.name: mapping.sources_of(f.name) if mapping is not None else [f.name] for f in fields}
    if any(f.repeated or f.type.upper() not in _USUAL_VALUES or len(sources[f.name]) != 1 for f in fields):
        return otherwise(e)
    keys = {f: sources[f.name][0] for f in fields}
    if len({key.lower() for key in keys.values()}) < len(keys):
        return otherwise(e)
    known = "|".join(f'"{re.escape(key)}":{_USUAL_VALUES[f.type.upper()]}' for f, key in keys.items())
    special = "|".join(re.escape(key) for key in (mapping.keys if mapping is not None else keys.values()))
    other = f'"(?!(?:{special})")[^"\\\\]*+":(?:{J.JSON_STRING}|true|false|null)'
    texts = "struct<" + ",".join(f"`{key.replace('`', '``')}`:string" for key in keys.values()) + ">"

    def typed(f: Field, text: Column) -> Column:
        if f.type.upper() == "STRING":
            return F.when(text.startswith(J.NUMBER_MARK), F.substring(text, 2, 1 << 30)).otherwise(text)
        return F.ltrim(text, F.lit(J.NUMBER_MARK)).try_cast(spark_type(f))

    def read(x: Column) -> Column:
        errors = _no_errors()
        if mapping is None:
            strangers = F.filter(F.json_object_keys(x["json"]), lambda k: ~k.isin(list(keys.values())))
            errors = F.when(x["json"].rlike(f"^\\{{(?:(?:{known}),?)*+\\}}\\z"), errors).otherwise(strangers)
        values = F.struct(*(typed(f, x["texts"][key]).alias(f.name) for f, key in keys.items()))
        usual = x["texts"].isNotNull() & x["json"].rlike(f"^\\{{(?:(?:{known}|{other}),?)*+\\}}\\z")
        return F.when(usual, F.struct(values.alias("v"), errors.alias("e"), F.lit(False).alias("f"))).otherwise(otherwise(e))

    return let(F.struct(e.try_cast("string").alias("json"), e.try_cast(texts).alias("texts")), read)


def _field_body(fld: Field, mapping: Mapping | None):
    def body(w):
        return _field(w["k"], w["v"], fld, mapping)

    return body


def _field(key: Column, v: Column, fld: Field, mapping: Mapping | None) -> Column:
    """Conform one present-or-missing value. Returns STRUCT<v, e, f>."""
    present = v.isNotNull()
    if fld.repeated:
        return _repeated(key, v, fld, mapping)
    if fld.is_record:
        def inner(sub: Column) -> Column:
            return F.struct(sub["v"].cast(spark_type(fld)).alias("v"), F.coalesce(sub["e"], _no_errors()).alias("e"),
                            F.coalesce(sub["f"], present).alias("f"))

        # Without an object there is no result, which is fatal if a value is there.
        return let(let(J.as_object(v), lambda o: F.when(o.isNotNull(), _level(o, fld.children, mapping))), inner)
    cast = coerce.cast_text(J.text_of(v), fld.type)

    def finish(c):
        bad = present & c["value"].isNull()
        return F.struct(
            c["value"].cast(spark_type(fld)).alias("v"),
            F.when(bad, F.array(key)).otherwise(_no_errors()).alias("e"),
            F.lit(False).alias("f"),
        )

    return let(F.struct(cast.value.alias("value")), finish)


def _unwrap(e: Column) -> Column:
    """A one-element array stands for its element, which is not unwrapped again."""
    return let(J.as_array(e), lambda arr: F.when(F.size(arr) == 1, F.element_at(arr, 1)).otherwise(e))


def _repeated(key: Column, v: Column, fld: Field, mapping: Mapping | None) -> Column:
    arr = J.as_array(v)
    present = v.isNotNull()
    elem_type = spark_type(Field(fld.name, fld.type, "NULLABLE", fld.children))
    if fld.is_record:
        def in_full(e):
            return let(J.as_object(e), lambda o: F.when(o.isNotNull(), _level(o, fld.children, mapping)))

        def per_element(e):
            return _usual_element(e, fld.children, mapping, in_full)

        def with_results(res):
            not_object = F.exists(res, lambda r: r.isNull())
            child_fatal = F.exists(res, lambda r: F.coalesce(r["f"], F.lit(False)))
            return F.struct(
                F.transform(res, lambda r: r["v"]).alias("v"),
                F.flatten(F.transform(res, lambda r: F.coalesce(r["e"], _no_errors()))).alias("e"),
                (not_object | child_fatal).alias("f"),
            )

        inner = let(F.transform(arr, per_element), with_results)
        return F.struct(
            inner["v"].cast(spark_type(fld)).alias("v"),
            F.coalesce(inner["e"], _no_errors()).alias("e"),
            (present & (arr.isNull() | F.coalesce(inner["f"], F.lit(False)))).alias("f"),
        )

    def per_scalar(e):
        cast = coerce.cast_text(J.text_of(_unwrap(e)), fld.type)
        return let(cast.value.cast(elem_type), lambda x: F.struct(x.alias("v"), x.isNotNull().alias("ok")))

    def with_items(items):
        return F.struct(
            F.transform(items, lambda x: x["v"]).alias("v"),
            F.transform(F.filter(items, lambda x: ~x["ok"]), lambda _x: key).alias("e"),
        )

    inner = let(F.transform(arr, per_scalar), with_items)
    return F.struct(
        inner["v"].cast(spark_type(fld)).alias("v"),
        F.coalesce(inner["e"], _no_errors()).alias("e"),
        (present & arr.isNull()).alias("f"),
    )


def _unknown_keys(m: Column, fields: tuple[Field, ...], mapping: Mapping | None) -> Column:
    names = [f.name for f in fields]
    if mapping is None:
        found = F.filter(F.map_keys(m), lambda k: ~k.isin(names))
    else:
        stray = [k for k, c in mapping.pairs if c not in set(names)]
        if not stray:
            return _no_errors()
        found = F.filter(F.map_keys(m), lambda k: k.isin(stray))
    return F.coalesce(found, _no_errors())


class _Steps(list):
    """Takes down the projections that are asked of it, to be applied to any number of DataFrames."""

    def withColumns(self, columns: dict[str, Column]) -> "_Steps":
        self.append(columns)
        return self

    def drop(self, *names: str) -> "_Steps":
        self.append(names)
        return self


def conform(df: DataFrame, fields: tuple[Field, ...], mapping: Mapping | None = None, doc: str = "doc") -> DataFrame:
    """Add ``row``, ``fatal``, ``error_fields`` and ``set_columns`` for documents in ``doc``.

    Laid out as staged projections of plain columns, one level of nesting at a time:
    the winning member and key of every field, the opened maps of records, the text and
    typed value of every scalar (times through the staged time parser), then one final
    projection assembling the row, the error keys and the fatal flag. Only list elements
    are conformed inside lambda functions. The expressions take long to build, so they are
    kept: each micro-batch of a stream applies the same ones.
    """
    steps, results = _conform_steps(fields, mapping, doc)
    out = df
    for step in steps:
        out = out.withColumns(step) if isinstance(step, dict) else out.drop(*step)
    return out.select(*df.columns, *results)


@lru_cache(maxsize=64)
def _conform_steps(fields: tuple[Field, ...], mapping: Mapping | None, doc: str) -> tuple[_Steps, list[Column]]:
    """The projections of ``conform`` and its result columns."""
    nodes = []  # (id, field, parent map column, depth)

    def walk(flds, parent: str, depth: int):
        for f in flds:
            nid = len(nodes)
            nodes.append((nid, f, parent, depth))
            if f.is_record and not f.repeated:
                walk(f.children, f"_c{nid}_m", depth + 1)

    walk(fields, doc, 0)
    out = _Steps()
    for depth in range(max(n[3] for n in nodes) + 1):
        level = [n for n in nodes if n[3] == depth]
        stage = {}
        for nid, f, parent, _ in level:
            m = F.col(parent)
            keys = mapping.sources_of(f.name) if mapping is not None else [f.name]
            if keys:
                stage[f"_c{nid}_k"] = F.coalesce(*[F.when(J.has_key(m, k), F.lit(k)) for k in reversed(keys)])
                stage[f"_c{nid}_v"] = F.coalesce(*[F.when(J.has_key(m, k), J.member(m, k)) for k in reversed(keys)])
            else:
                stage[f"_c{nid}_k"] = F.lit(None).cast("string")
                stage[f"_c{nid}_v"] = F.lit(None).cast("variant")
        out = out.withColumns(stage)
        maps = {f"_c{nid}_m": J.as_object(F.col(f"_c{nid}_v")) for nid, f, _, _ in level if f.is_record and not f.repeated}
        if maps:
            out = out.withColumns(maps)
    scalars = [(nid, f) for nid, f, _, _ in nodes if not f.is_record and not f.repeated]
    out = out.withColumns({f"_c{nid}_t": J.text_of(F.col(f"_c{nid}_v"), bind=False) for nid, _ in scalars})
    times = [(nid, f) for nid, f in scalars if f.type.upper() in _TIME_TYPES]
    if times:
        out = timestamps.with_parsed(out, {f"_c{nid}_x": F.col(f"_c{nid}_t") for nid, _ in times})
        dates = {f"_c{nid}_x": timestamps.utc_date(F.col(f"_c{nid}_x")) for nid, f in times if f.type.upper() == "DATE"}
        if dates:
            out = out.withColumns(dates)
    typed = {}
    for nid, f in scalars:
        if f.type.upper() in _TIME_TYPES:
            continue
        typed[f"_c{nid}_x"] = coerce.cast_text(F.col(f"_c{nid}_t"), f.type, bind=False).value.cast(spark_type(f))
    for nid, f, _, _ in nodes:
        if f.repeated:
            typed[f"_c{nid}_r"] = _repeated(F.col(f"_c{nid}_k"), F.col(f"_c{nid}_v"), f, mapping)
    out = out.withColumns(typed)

    errors = [_unknown_keys(F.col(doc), fields, mapping)]
    fatal = F.lit(False)
    by_parent: dict[str, list] = {}
    for n in nodes:
        by_parent.setdefault(n[2], []).append(n)

    def build(parent: str) -> Column:
        parts = []
        for nid, f, _, _ in by_parent.get(parent, []):
            if f.repeated:
                parts.append(F.col(f"_c{nid}_r.v").alias(f.name))
            elif f.is_record:
                m = F.col(f"_c{nid}_m")
                parts.append(F.when(m.isNotNull(), build(f"_c{nid}_m")).alias(f.name))
            else:
                parts.append(F.col(f"_c{nid}_x").alias(f.name))
        return F.struct(*parts)

    for nid, f, _, _ in nodes:
        v = F.col(f"_c{nid}_v")
        if f.repeated:
            errors.append(F.col(f"_c{nid}_r.e"))
            fatal = fatal | F.coalesce(F.col(f"_c{nid}_r.f"), F.lit(False))
        elif f.is_record:
            m = F.col(f"_c{nid}_m")
            fatal = fatal | (v.isNotNull() & m.isNull())
            errors.append(F.when(m.isNotNull(), _unknown_keys(m, f.children, mapping)).otherwise(_no_errors()))
        else:
            bad = v.isNotNull() & F.col(f"_c{nid}_x").isNull()
            errors.append(F.when(bad, F.array(F.col(f"_c{nid}_k"))).otherwise(_no_errors()))
    set_count = F.lit(0)
    for nid, f, parent, depth in nodes:
        if depth == 0:
            set_count = set_count + F.col(f"_c{nid}_k").isNotNull().cast("int")
    out = out.withColumns({"_c_fatal": fatal})
    return out, [
        F.when(~F.col("_c_fatal"), build(doc)).alias("row"),
        F.col("_c_fatal").alias("fatal"),
        F.when(F.col("_c_fatal"), _no_errors()).otherwise(F.array_sort(F.concat(*errors))).alias("error_fields"),
        set_count.cast("int").alias("set_columns"),
    ]


def type_cast_message(error_fields: Column) -> Column:
    return F.concat(F.lit(TYPE_CAST_MESSAGE + "  "), F.array_join(error_fields, ", "))


def route(df: DataFrame, fields: tuple[Field, ...], mapping: Mapping | None = None) -> DataFrame:
    """Add ``status``, ``row_written`` and ``error`` to conformed rows.

    ``Type cast Error`` rows are written *and* reported; ``Invalid Record`` and ``Schema
    Mismatch`` rows are only reported.
    """
    status = (
        F.when(F.col("fatal"), F.lit(STATUS_MISMATCH))
        .when(F.size("error_fields") > 0, F.lit(STATUS_TYPE_CAST))
        .when(F.col("set_columns") <= 1, F.lit(STATUS_INVALID))
        .otherwise(F.lit(STATUS_CLEAN))
    )
    invalid_text = INVALID_RECORD_MESSAGE.format(p=len(mapping) if mapping else 0, f=len(fields))
    error = (
        F.when(F.col("status") == STATUS_TYPE_CAST, type_cast_message(F.col("error_fields")))
        .when(F.col("status") == STATUS_INVALID, F.lit(invalid_text))
        .when(F.col("status") == STATUS_MISMATCH, F.lit("a record or list does not match the table schema"))
    )
    return (
        df.withColumn("status", status)
        .withColumn("row_written", F.col("status").isin(STATUS_CLEAN, STATUS_TYPE_CAST))
        .withColumn("error", error)
    )


def validate_rows(df: DataFrame, fields: tuple[Field, ...], mapping: Mapping | None = None, doc: str = "doc") -> DataFrame:
    """Conform and route: adds the conformance columns plus ``status``, ``row_written``, ``error``."""
    return route(conform(df, fields, mapping, doc), fields, mapping)
