"""Document reshaping: JSON edits expressed as map functions over opened documents.

Each operator takes and returns an opened object (``MAP<STRING,VARIANT>``), so edits
compose as plain column expressions and run inside the JVM. When an operator's
precondition does not hold (a missing key, a member of the wrong kind) the document is
returned unchanged, never an error. On typed structs the same edits are the stock
``withField`` and ``dropFields``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions import json as J
from feedlake.functions.json import let

KINDS = ("ARRAY", "PRIMITIVE", "OBJECT", "NOT_NULL", "NULL")


def empty_object() -> Column:
    return F.create_map().cast(J.OBJECT)


def object_or_empty(m: Column, name: str) -> Column:
    """The named member when it is an object, else ``{}`` (missing, null or another kind)."""
    return F.coalesce(J.as_object(J.member(m, name)), empty_object())


def field_is(m: Column, name: str, kind: str) -> Column:
    """Whether member ``name`` is of ``kind`` (ARRAY, PRIMITIVE, OBJECT, NOT_NULL, NULL).

    A missing member is false for every kind, as is any member of a null map.
    """
    v = J.member(m, name)
    kind = kind.upper()
    if kind == "ARRAY":
        test = J.is_array(v)
    elif kind == "OBJECT":
        test = J.is_object(v)
    elif kind == "PRIMITIVE":
        test = J.is_primitive(v)
    elif kind == "NULL":
        test = J.is_json_null(v)
    elif kind == "NOT_NULL":
        test = v.isNotNull() & ~J.is_json_null(v)
    else:
        raise ValueError(f"unknown kind {kind!r}; expected one of {KINDS}")
    return F.coalesce(test, F.lit(False))


def rename_field(m: Column, name: str, new_name: str) -> Column:
    """Rename a key of any kind (null included), overwriting ``new_name``.

    Renaming a key to itself leaves the document unchanged.
    """
    if name == new_name:
        return m
    return F.when(J.has_key(m, name), J.put(J.drop_keys(m, name), new_name, J.member(m, name))).otherwise(m)


def _with_member(m: Column, key: str, body) -> Column:
    """Apply ``body`` to member ``key`` opened as an object; unchanged when it is not one."""
    return let(J.as_object(J.member(m, key)), lambda sub: F.when(sub.isNotNull(), body(sub)).otherwise(m))


def move_property(m: Column, from_key: str, to_key: str, name: str) -> Column:
    """Move primitive ``name`` from object ``from_key`` to object ``to_key``, as text."""

    def body(src):
        def into(dst):
            v = J.member(src, name)
            moved = J.put(J.put(m, from_key, J.to_variant(J.drop_keys(src, name))), to_key,
                          J.to_variant(J.put(dst, name, J.string_variant(J.text_of(v)))))
            return F.when(J.is_primitive(v), moved).otherwise(m)

        return let(J.as_object(J.member(m, to_key)), lambda dst: F.when(dst.isNotNull(), into(dst)).otherwise(m))

    return _with_member(m, from_key, body)


def fold_field_into_array(obj: Column, array_key: str, name: str, label: str,
                          value_key: str = "code", type_key: str = "role") -> Column:
    """Remove primitive ``name`` and append ``{value_key: text, type_key: label}`` to a list.

    Unchanged when ``name`` is missing, null, an object or an array. Repeated for several
    names it unpivots columns into a list of labelled values.
    """
    v = J.member(obj, name)
    arr = F.coalesce(J.as_array(J.member(obj, array_key)), F.array().cast(J.ARRAY))
    entry = J.to_variant(F.create_map(F.lit(value_key), J.string_variant(J.text_of(v)),
                                      F.lit(type_key), J.string_variant(F.lit(label))))
    folded = J.put(J.drop_keys(obj, name), array_key, J.to_variant(F.array_append(arr, entry)))
    return F.when(J.is_primitive(v), folded).otherwise(obj)


def move_field_to_root(m: Column, sub_key: str, src: str, target: str) -> Column:
    """Lift ``sub_key.src`` (any kind, null included) to the root as ``target``."""

    def body(sub):
        lifted = J.put(J.put(m, sub_key, J.to_variant(J.drop_keys(sub, src))), target, J.member(sub, src))
        return F.when(J.has_key(sub, src), lifted).otherwise(m)

    return _with_member(m, sub_key, body)


def hoist_fields(m: Column, sub_key: str) -> Column:
    """Lift all members of object ``sub_key`` to the root (the child wins a clash), drop it.

    The wrapper key is removed last, so a child with the wrapper's own name is lost too.
    """

    def body(sub):
        keys = F.map_keys(sub)
        merged = F.map_concat(F.map_filter(m, lambda k, _v: ~F.array_contains(keys, k)), sub)
        return J.drop_keys(merged, sub_key)

    return _with_member(m, sub_key, body)


def add_nested_field(m: Column, sub_key: str, name: str, value: Column) -> Column:
    """Set string ``name`` in object ``sub_key``, then drop that object's nulls at every depth."""

    def body(sub):
        return J.put(m, sub_key, J.to_variant(J.strip_nulls_object(J.put(sub, name, J.string_variant(value)))))

    return _with_member(m, sub_key, body)


def rename_nested_field(m: Column, sub_key: str, src: str, target: str) -> Column:
    """Rename ``src`` inside object ``sub_key``, then drop that object's nulls at every depth."""

    def body(sub):
        return J.put(m, sub_key, J.to_variant(J.strip_nulls_object(rename_field(sub, src, target))))

    return _with_member(m, sub_key, body)


def copy_field_to_root(m: Column, sub_key: str, src: str, target: str) -> Column:
    """Copy ``sub_key.src`` (any kind, null included) to the root as ``target``."""

    def body(sub):
        return F.when(J.has_key(sub, src), J.put(m, target, J.member(sub, src))).otherwise(m)

    return _with_member(m, sub_key, body)


def copy_property(src: Column, name: str, dest: Column, new_name: str) -> Column:
    """``dest`` with ``new_name`` set to the text of ``src.name`` when that is a primitive."""
    v = J.member(src, name)
    return F.when(J.is_primitive(v), J.put(dest, new_name, J.string_variant(J.text_of(v)))).otherwise(dest)


def copy_properties(src: Column, dest: Column, renames: list[tuple[str, str]]) -> Column:
    """Several ``copy_property`` steps as one map merge: each primitive ``src[a]`` sets ``dest[b]``."""
    pairs = []
    for a, b in renames:
        pairs += [F.lit(b), J.string_variant(J.text_of(J.member(src, a)))]
    copies = F.map_filter(F.create_map(*pairs), lambda _k, v: v.isNotNull())

    def merge(c):
        keys = F.map_keys(c)
        return F.map_concat(F.map_filter(dest, lambda k, _v: ~F.array_contains(keys, k)), c)

    return let(copies, merge)
