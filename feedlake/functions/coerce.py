"""Casts from a JSON primitive's text to target column types.

Every cast starts from the value's text (a string's content, a number's own spelling,
``true``/``false``) and returns a :class:`Cast` pair: the typed value and whether the text
was acceptable. Spark's stock casts are close but not equal (they round decimals, accept
padded integers, read ``yes`` as true and ``inf`` as a float), so each cast guards the text
first and then uses the built-in conversion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions import timestamps
from feedlake.functions.json import let

NUMERIC_TYPE = "decimal(38,9)"
NUMERIC_SCALE = 9

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
_FLOAT_TEXT = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)\z"
# Characters at or below U+0020 (controls and space), removed from both ends.
_EDGE_CONTROLS = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"
# Digits beyond which a shifted decimal point cannot change the cast's outcome.
_SHIFT_LIMIT = 64


@dataclass(frozen=True)
class Cast:
    value: Column
    ok: Column

    @staticmethod
    def of(text: Column, body, bind: bool = True) -> "Cast":
        """Bind ``text`` once; ``body(t)`` returns the typed value (null when refused).

        ``bind=False`` applies ``body`` directly, for inputs that are plain column references.
        """
        if not bind:
            value = body(text)
            return Cast(value, value.isNotNull())
        res = let(text, lambda t: F.struct(body(t).alias("value"), t.isNotNull().alias("present")))
        return Cast(res["value"], res["value"].isNotNull())


def trim_controls(text: Column) -> Column:
    """Remove every leading and trailing character whose code point is at most U+0020."""
    return F.regexp_replace(text, _EDGE_CONTROLS, "")


def to_string(text: Column) -> Cast:
    """STRING target: the text itself; any primitive is acceptable."""
    return Cast(text, text.isNotNull())


def to_boolean(text: Column, bind: bool = True) -> Cast:
    """BOOLEAN target: ``1`` or ``true`` in any letter case is true, all other text false."""
    return Cast.of(text, lambda t: F.when(t.isNotNull(), F.lower(t).isin("1", "true")), bind)


def to_integer(text: Column, bind: bool = True) -> Cast:
    """INTEGER target: optional sign and ASCII digits within the signed 64-bit range."""
    return Cast.of(text, lambda t: F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint")), bind)


def to_numeric(text: Column, bind: bool = True) -> Cast:
    """NUMERIC target: exact decimal cut toward zero at nine places.

    Accepts an optional sign, digits with an optional point (digits on one side at least)
    and an optional exponent. The decimal point is shifted by the exponent in the text and
    surplus fraction digits are cut before the cast, so no rounding ever happens. A value
    that needs more than 29 integer digits is refused.
    """
    return Cast.of(text, _numeric_value, bind)


def _numeric_value(text: Column) -> Column:
    m = _DECIMAL_TEXT
    parts = F.struct(
        F.regexp_extract(text, m, 1).alias("sign"),
        F.regexp_extract(text, m, 2).alias("int_part"),
        F.regexp_extract(text, m, 3).alias("frac_part"),
        F.regexp_extract(text, m, 4).alias("exp_text"),
        text.rlike(m).alias("matches"),
    )
    return let(parts, _numeric_from_parts)


def _numeric_from_parts(p: Column) -> Column:
    int_part, frac_part, exp_text = p["int_part"], p["frac_part"], p["exp_text"]
    well_formed = p["matches"] & ((F.length(int_part) + F.length(frac_part)) > 0)
    # An exponent of ten digits or more moves the point out of sight, whatever it is.
    beyond = F.when(exp_text.startswith("-"), F.lit(-1_000_000_000)).otherwise(F.lit(1_000_000_000))
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(F.greatest(F.lit(-1_000_000_000), F.least(F.lit(1_000_000_000), F.coalesce(exp_text.try_cast("int"), beyond))))
    every = F.concat(int_part, frac_part)
    digits = F.regexp_replace(every, "^0+", "")
    # Position of the decimal point within ``digits`` after applying the exponent.
    point = F.length(int_part) - (F.length(every) - F.length(digits)) + exponent
    shape = F.struct(
        well_formed.alias("ok"), digits.alias("digits"),
        point.alias("point"), (~digits.rlike("[1-9]")).alias("all_zero"), p["sign"].alias("sign"),
    )

    def build(s):
        digits, point = s["digits"], s["point"]
        n = F.length(digits)
        clamped = F.greatest(F.least(point, F.lit(_SHIFT_LIMIT)), F.lit(-_SHIFT_LIMIT))
        whole = (
            F.when(clamped <= 0, F.lit("0"))
            .when(clamped >= n, F.concat(digits, F.repeat(F.lit("0"), clamped - n)))
            .otherwise(F.substring(digits, F.lit(1), clamped))
        )
        fraction = (
            F.when(clamped <= 0, F.concat(F.repeat(F.lit("0"), -clamped), digits))
            .when(clamped >= n, F.lit(""))
            .otherwise(F.substring(digits, clamped + 1, n))
        )
        cut = F.substring(F.concat(fraction, F.lit("0" * NUMERIC_SCALE)), F.lit(1), F.lit(NUMERIC_SCALE))
        shifted = F.concat(s["sign"], whole, F.lit("."), cut)
        return (
            F.when(~s["ok"], F.lit(None).cast(NUMERIC_TYPE))
            .when(s["all_zero"], F.lit(0).cast(NUMERIC_TYPE))
            .when(point > _SHIFT_LIMIT, F.lit(None).cast(NUMERIC_TYPE))
            .otherwise(shifted.try_cast(NUMERIC_TYPE))
        )

    return let(shape, build)


def to_float(text: Column, bind: bool = True) -> Cast:
    """FLOAT target: read at 32-bit precision, returned as the double of the same text.

    Surrounding control characters and spaces are allowed, as are a trailing ``f``, ``F``,
    ``d`` or ``D`` and the words ``NaN`` and ``Infinity`` (signed). ``19.99`` gives 19.99,
    not the widened 19.9899997..., and values beyond the float range give infinity.
    """
    return Cast.of(text, lambda raw: let(trim_controls(raw), _float_value), bind)


def _float_value(t: Column) -> Column:
    accepted = t.rlike(_FLOAT_TEXT)
    unsigned = F.regexp_replace(t, "^[+-]", "")
    negative = t.startswith("-")
    special = (
        F.when(unsigned == "NaN", F.lit(float("nan")))
        .when(unsigned == "Infinity", F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )
    as_float = F.regexp_replace(t, "[fFdD]$", "").try_cast("float")
    return F.when(accepted, F.coalesce(special, as_float.cast("string").try_cast("double")))


def to_timestamp(text: Column, sentinel: str | None = "every_1970") -> Cast:
    """TIMESTAMP target: mixed-format text to a UTC instant (see ``timestamps``)."""
    return Cast.of(text, lambda t: timestamps.coerce_timestamp(t, sentinel))


def to_date(text: Column, sentinel: str | None = "every_1970") -> Cast:
    """DATE target: the UTC date of the mixed-format instant."""
    return Cast.of(text, lambda t: timestamps.coerce_date(t, sentinel))


# Spark type text of each target type name; any other name is carried as unchecked text.
SPARK_TYPES = {
    "STRING": "STRING",
    "INTEGER": "BIGINT",
    "NUMERIC": "DECIMAL(38,9)",
    "FLOAT": "DOUBLE",
    "BOOLEAN": "BOOLEAN",
    "TIMESTAMP": "TIMESTAMP",
    "DATE": "DATE",
}


def cast_text(text: Column, target_type: str, bind: bool = True) -> Cast:
    """Cast primitive text to a target type name (``STRING``, ``INTEGER``, ``NUMERIC`` ...)."""
    t = target_type.upper()
    if t == "INTEGER":
        return to_integer(text, bind)
    if t == "NUMERIC":
        return to_numeric(text, bind)
    if t == "FLOAT":
        return to_float(text, bind)
    if t == "BOOLEAN":
        return to_boolean(text, bind)
    if t == "TIMESTAMP":
        return to_timestamp(text)
    if t == "DATE":
        return to_date(text)
    return to_string(text)
