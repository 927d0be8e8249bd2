"""Target table schemas and field mappings, read from their stored definitions.

A target schema is stored one row per field (``table_name, position, field_path,
field_type, field_mode``; dotted paths for nested fields). It drives validation, so it is
read once when the job is planned and folded into the plan as literals. Both tables are
small fixed configuration; reading them to the driver is bounded by their definition.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType, LongType, StringType,
    StructField, StructType, TimestampType,
)


@dataclass(frozen=True)
class Field:
    """One target field: name, type name, mode and (for RECORD) its children in order."""

    name: str
    type: str
    mode: str = "NULLABLE"
    children: tuple["Field", ...] = field(default_factory=tuple)

    @property
    def is_record(self) -> bool:
        return self.type.upper() in ("RECORD", "STRUCT")

    @property
    def repeated(self) -> bool:
        return self.mode.upper() == "REPEATED"

    @property
    def required(self) -> bool:
        return self.mode.upper() == "REQUIRED"


def path_of(parent: str, name: str) -> str:
    """The dotted path of a field in the record ``parent``, which is empty at the top."""
    return f"{parent}.{name}" if parent else name


def widen(fields: tuple[Field, ...], added: dict[str, list[str]], parent: str = "") -> tuple[Field, ...]:
    """The field tree with further nullable texts, given as names by the dotted path of their record."""
    kept = tuple(replace(f, children=widen(f.children, added, path_of(parent, f.name))) if f.is_record else f for f in fields)
    return kept + tuple(Field(name, "STRING") for name in sorted(added.get(parent, ())))


_SCALAR_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "NUMERIC": DecimalType(38, 9),
    "FLOAT": DoubleType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATE": DateType(),
}


def fields_from_rows(rows: list[tuple[int, str, str, str]]) -> tuple[Field, ...]:
    """Build the field tree from ``(position, field_path, field_type, field_mode)`` rows."""
    if not rows:
        raise ValueError("the table has no fields")
    ordered = sorted(rows, key=lambda r: r[0])
    nodes: dict[str, dict] = {}
    roots: list[str] = []
    for _, path, ftype, mode in ordered:
        nodes[path] = {"type": ftype, "mode": mode, "children": []}
        parent = path.rsplit(".", 1)[0] if "." in path else None
        if parent is None:
            roots.append(path)
        elif parent in nodes:
            nodes[parent]["children"].append(path)
        else:
            raise ValueError(f"field {path} comes before its parent {parent}")

    def build(path: str) -> Field:
        n = nodes[path]
        return Field(path.rsplit(".", 1)[-1], n["type"].upper(), n["mode"].upper(),
                     tuple(build(c) for c in n["children"]))

    return tuple(build(p) for p in roots)


def read_table_fields(table_fields: DataFrame, table_name: str) -> tuple[Field, ...]:
    """The field tree of ``table_name`` from a stored field list; an error if it has none."""
    rows = (
        table_fields.where(F.col("table_name") == table_name)
        .select("position", "field_path", "field_type", "field_mode")
        .dropDuplicates(["field_path"])
        .collect()
    )
    if not rows:
        raise ValueError(f"table {table_name!r} has no fields")
    return fields_from_rows([tuple(r) for r in rows])


def read_mapping(field_mappings: DataFrame, table_name: str) -> list[tuple[str, str]]:
    """The flat source-key to column mapping of ``table_name``, in its stored order."""
    rows = (
        field_mappings.where(F.col("table_name") == table_name)
        .select("source_key", "column_name")
        .collect()
    )
    seen: set[str] = set()
    out = []
    for r in rows:
        if r.source_key not in seen:
            seen.add(r.source_key)
            out.append((r.source_key, r.column_name))
    return out


def spark_type(f: Field) -> DataType:
    """The Spark type of a field (children nested, REPEATED wrapped in an array)."""
    if f.is_record:
        base: DataType = StructType([StructField(c.name, spark_type(c)) for c in f.children])
    else:
        base = _SCALAR_TYPES.get(f.type.upper(), StringType())
    return ArrayType(base) if f.repeated else base


def to_struct_type(fields: tuple[Field, ...]) -> StructType:
    return StructType([StructField(f.name, spark_type(f)) for f in fields])


def type_texts(table_fields: DataFrame) -> DataFrame:
    """``(table_name, position, field_name, spark_type, required)`` of each top-level field of every table.

    ``spark_type`` is upper-case type text without spaces, e.g. ``STRUCT<a:BIGINT,b:ARRAY<STRING>>``. It is put together level
    by level, the deepest first. A field whose record is missing is an error.
    """
    scalar = F.coalesce(F.create_map(*(F.lit(x) for name, t in _SCALAR_TYPES.items() for x in (name, t.simpleString().upper())))[F.upper("field_type")],
                        F.lit("STRING"))
    names = F.split("field_path", r"\.")
    fields = table_fields.dropDuplicates(["table_name", "field_path"]).select(
        "table_name", "position", "field_path", F.array_join(F.slice(names, 1, F.size(names) - 1), ".").alias("parent"),
        F.element_at(names, -1).alias("field_name"), F.size(names).alias("level"), scalar.alias("scalar"),
        F.upper("field_type").isin("RECORD", "STRUCT").alias("is_record"), F.upper("field_mode").alias("mode"))
    inner = None
    for level in range(fields.agg(F.max("level")).first()[0] or 1, 0, -1):
        here = fields.where(F.col("level") == level)
        if inner is None:
            here = here.withColumn("children", F.lit(None).cast("string"))
        else:
            here = here.join(inner, ["table_name", "field_path"], "full")
        record = F.concat(F.lit("STRUCT<"), F.coalesce("children", F.lit("")), F.lit(">"))
        single = F.when(F.col("level").isNull(), F.raise_error(F.concat(F.lit("no record "), "field_path"))).when(F.col("is_record"), record).otherwise(F.col("scalar"))
        typed = here.withColumn("single", single).withColumn("spark_type", F.expr("if(mode = 'REPEATED', concat('ARRAY<', single, '>'), single)"))
        member = F.struct("position", F.concat("field_name", F.lit(":"), "spark_type").alias("text"))
        inner = typed.groupBy("table_name", F.col("parent").alias("field_path")).agg(
            F.array_join(F.array_sort(F.collect_list(member))["text"], ",").alias("children"))
    return typed.select("table_name", "position", "field_name", "spark_type", F.coalesce(F.col("mode") == "REQUIRED", F.lit(False)).alias("required"))
