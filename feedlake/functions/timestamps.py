"""Mixed-format date-time text to UTC instants, as built-in column expressions.

Producers send date-times in many spellings: ``yyyy-MM-dd`` or ``dd/MM/yyyy``, alone or with a
time of day down to minutes, seconds or milliseconds after ``T`` or a space, and ``dd-MMM``. A
value is read with the first of 21 patterns, the longer ones first, that matches a *prefix* of the
text (anything after the match is ignored), with strict field ranges and calendar checks, in UTC
unless the text carries a zone. The parse keeps these consequences of prefix matching:

* the fraction after the seconds is a count of milliseconds (``.5`` is 5 ms) and a value
  above 999 makes every millisecond pattern fail, so a seconds pattern drops the fraction;
* an offset after a fraction in the ``T`` form is ignored (the plain millisecond pattern
  matches first); an out-of-range time falls through to shorter patterns, down to the date;
* spaces and tabs before any numeric field or zone are skipped;
* the ``HH24`` patterns can never match, since the hour field has already taken the digits;
* ``dd-MMM`` carries no year, so it reads as 1970.

Then the year-1970 sentinel applies: any result in UTC year 1970 becomes year 9999 with the
same month, day and time (``sentinel="every_1970"``, the default), or only results of the
year-less ``dd-MMM`` pattern do (``sentinel="yearless_only"``), or none (``sentinel=None``).

Zone names come from the fixed table ``ZONE_OFFSETS``; numeric offsets are applied by
arithmetic, so the answer is the same on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.json import let

# Zone abbreviations accepted after a time, with their fixed offsets from UTC in minutes.
ZONE_OFFSETS = {
    "UTC": 0, "GMT": 0, "WET": 0, "WEST": 60, "CET": 60, "CEST": 120, "EET": 120,
    "EEST": 180, "MSK": 180, "IST": 330, "SGT": 480, "HKT": 480, "JST": 540, "KST": 540,
    "AEST": 600, "AEDT": 660, "NZST": 720, "NZDT": 780, "HST": -600, "AKST": -540,
    "AKDT": -480, "PST": -480, "PDT": -420, "MST": -420, "MDT": -360, "CST": -360,
    "CDT": -300, "EST": -300, "EDT": -240,
}

# English month names, long then short, as read by the MMM field (any letter case).
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june", "july", "august",
    "september", "october", "november", "december",
    "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec",
]

# Microseconds from 1970-01-01 to 9999-01-01; both years have 365 days, so adding it moves
# a 1970 instant to the same month, day and time of year 9999.
_SHIFT_1970_TO_9999_US = 253370764800 * 1_000_000
_YEAR_1970_END_US = 31536000 * 1_000_000

_SEP = "\u0001"
_SP = "[ \\t]*"
_NUM = "(\\d++)"
# One pass extracts every field: date (two shapes sharing one separator), optional time
# with optional seconds and fraction, and the rest of the text.
_MASTER = (
    "(?s)^" + _SP + _NUM + "([-/])" + _SP + _NUM + "\\2" + _SP + _NUM
    + "(?:([T ])" + _SP + _NUM + ":" + _SP + _NUM
    + "(?::" + _SP + _NUM + "(?:(\\.)" + _SP + _NUM + ")?)?)?"
    + "(.*)$"
)
_GROUPS = ["a", "sep", "b", "c", "tsep", "hh", "mi", "ss", "dot", "frac", "rest"]
_DAY_MONTH = (
    "(?si)^" + _SP + _NUM + "-" + _SP + "(" + "|".join(MONTH_NAMES) + ")"
)
_ZONE_NAMES = sorted(ZONE_OFFSETS, key=lambda z: (-len(z), z))
# The usual spellings: fields of full width, and after them only what the patterns read or may ignore.
_HM = "(?:[01]\\d|2[0-3]):[0-5]\\d"
_ISO_TIME = f"T{_HM}(?::[0-5]\\d(?:\\.\\d{{1,3}}Z?|Z|[+-](?:[01]\\d|2[0-3]):?[0-5]\\d)?)?| {_HM}:[0-5]\\d(?:\\.\\d\\d\\d(?: [A-Z]{{3,4}})?)?"
_PLAIN = (f"^(?:[1-9]\\d{{3}}-\\d\\d-\\d\\d(?:{_ISO_TIME})?"
          f"|\\d\\d/\\d\\d/[1-9]\\d{{3}}(?:[T ]{_HM}:[0-5]\\d(?:\\.\\d{{1,3}})?Z?)?)\\z")
# How every text begins that any pattern matches.
_DATED = "^" + _SP + "\\d+[-/]"


def _int(s: Column) -> Column:
    return F.when(s != "", s).try_cast("int")


def _zone_minutes(zone_text: Column) -> Column:
    """Offset in minutes of a 'z'/'Z' zone field at the start of ``zone_text``; null if none.

    Accepts ``+hhmm``/``-hhmm``, ``GMT`` alone, ``GMT+h:mm``/``GMT-hh:mm`` and the names of
    ``ZONE_OFFSETS`` (any letter case), each after optional spaces or tabs.
    """
    rfc_re = "^" + _SP + "([+-])(\\d\\d)(\\d\\d)"
    rfc_sign = F.regexp_extract(zone_text, rfc_re, 1)
    rfc_h = _int(F.regexp_extract(zone_text, rfc_re, 2))
    rfc_m = _int(F.regexp_extract(zone_text, rfc_re, 3))
    gmt_re = "(?i)^" + _SP + "GMT([+-])(\\d\\d?):(\\d\\d)"
    gmt_sign = F.regexp_extract(zone_text, gmt_re, 1)
    gmt_h = _int(F.regexp_extract(zone_text, gmt_re, 2))
    gmt_m = _int(F.regexp_extract(zone_text, gmt_re, 3))
    name = F.upper(F.regexp_extract(zone_text, "(?i)^" + _SP + "(" + "|".join(_ZONE_NAMES) + ")", 1))
    gmt_signed = zone_text.rlike("(?i)^" + _SP + "GMT[+-]")
    table = F.create_map(*[x for z in _ZONE_NAMES for x in (F.lit(z), F.lit(ZONE_OFFSETS[z]))])

    def signed(sign, h, m):
        return F.when((h <= 23) & (m <= 59), F.when(sign == "-", -1).otherwise(1) * (h * 60 + m))

    return (
        F.when(rfc_sign != "", signed(rfc_sign, rfc_h, rfc_m))
        .when(gmt_signed, F.when(gmt_sign != "", signed(gmt_sign, gmt_h, gmt_m)))
        .when(name != "", F.try_element_at(table, name))
    )


def _iso_zone_minutes(zone_text: Column) -> Column:
    """Offset in minutes of an ISO 'XXX' zone field: ``Z`` or ``+hh:mm``/``-hh:mm``."""
    re_ = "^" + _SP + "([+-])(\\d\\d):(\\d\\d)"
    sign = F.regexp_extract(zone_text, re_, 1)
    h = _int(F.regexp_extract(zone_text, re_, 2))
    m = _int(F.regexp_extract(zone_text, re_, 3))
    return (
        F.when(zone_text.rlike("^" + _SP + "Z"), F.lit(0))
        .when((sign != "") & (h <= 23) & (m <= 59), F.when(sign == "-", -1).otherwise(1) * (h * 60 + m))
    )


def _valid_date(year: Column, month: Column, day: Column) -> Column:
    """True for a real calendar date in years 1 to 9999 (proleptic Gregorian)."""
    return F.coalesce(
        (year >= 1) & (year <= 9999) & (month >= 1) & (month <= 12) & (day >= 1) & (day <= 31)
        & F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")).isNotNull(),
        F.lit(False),
    )


@dataclass(frozen=True)
class ParsedTime:
    """The parse of one mixed-format text: instant before the sentinel, and pattern number."""

    instant: Column  # TIMESTAMP, null when no pattern matches
    pattern: Column  # INT 1..21, 0 when no pattern matches


def _first(conditions: list[tuple[int, Column]]) -> Column:
    out = None
    for number, cond in conditions:
        out = F.when(cond, F.lit(number)) if out is None else out.when(cond, F.lit(number))
    return out.otherwise(F.lit(0))


def _parse_struct(text: Column) -> Column:
    """STRUCT<instant TIMESTAMP, pattern INT> of one text (see ``parse_mixed``)."""

    def with_text(t):
        replaced = F.regexp_replace(t, _MASTER, _SEP + _SEP.join(f"${i}" for i in range(1, len(_GROUPS) + 1)))
        return let(F.split(replaced, _SEP), lambda p: with_parts(t, p))

    def with_parts(t, p):
        matched = (F.size(p) > len(_GROUPS)) & (F.element_at(p, 1) == "")
        g = {name: F.when(matched, F.element_at(p, i + 2)) for i, name in enumerate(_GROUPS)}
        a, b, c = _int(g["a"]), _int(g["b"]), _int(g["c"])
        rest = g["rest"]
        after_sec = F.when(g["dot"] != "", F.concat(F.lit("."), g["frac"], rest)).otherwise(rest)
        dm_day = _int(F.regexp_extract(t, _DAY_MONTH, 1))
        dm_name = F.lower(F.regexp_extract(t, _DAY_MONTH, 2))
        numbers = {name: i % 12 + 1 for i, name in enumerate(MONTH_NAMES)}
        month_no = F.create_map(*[x for name, no in numbers.items() for x in (F.lit(name), F.lit(no))])
        dm_month = F.try_element_at(month_no, dm_name)
        facts = F.struct(
            (matched & (g["sep"] == "-") & _valid_date(a, b, c)).alias("iso"),
            (matched & (g["sep"] == "/") & _valid_date(c, b, a)).alias("dmy"),
            _zone_minutes(F.substring(rest, 2, 1 << 20)).alias("zone_named"),
            _zone_minutes(after_sec).alias("zone_rfc"),
            _iso_zone_minutes(after_sec).alias("zone_iso"),
            dm_month.alias("dm_month"),
            dm_day.alias("dm_day"),
            ((dm_name != "") & _valid_date(F.lit(1970), dm_month, dm_day)).alias("yearless"),
            rest.startswith("Z").alias("zulu_ms"),
            after_sec.startswith("Z").alias("zulu_s"),
            rest.startswith(" ").alias("space_after_ms"),
        )
        return let(facts, lambda f: with_facts(g, a, b, c, f))

    def with_facts(g, a, b, c, f):
        hh, mi, ss, frac = _int(g["hh"]), _int(g["mi"]), _int(g["ss"]), _int(g["frac"])
        iso, dmy = f["iso"], f["dmy"]
        tee = g["tsep"] == "T"
        space = g["tsep"] == " "
        hm_ok = (g["tsep"] != "") & (hh <= 23) & (mi <= 59)
        s_ok = hm_ok & (g["ss"] != "") & (ss <= 59)
        ms_ok = s_ok & (g["dot"] != "") & (frac <= 999)
        pattern = _first([
            # 1 and 4 (HH24) never match.
            (2, iso & tee & ms_ok & f["zulu_ms"]),
            (3, iso & space & ms_ok & f["space_after_ms"] & f["zone_named"].isNotNull()),
            (5, dmy & tee & ms_ok & f["zulu_ms"]),
            (6, iso & tee & ms_ok),
            (7, iso & space & ms_ok),
            (8, dmy & tee & ms_ok),
            (9, dmy & space & ms_ok),
            (10, iso & tee & s_ok & f["zulu_s"]),
            (11, dmy & tee & s_ok & f["zulu_s"]),
            (12, iso & tee & s_ok & f["zone_rfc"].isNotNull()),
            (13, iso & tee & s_ok & f["zone_iso"].isNotNull()),
            (14, iso & space & s_ok),
            (15, dmy & space & s_ok),
            (16, dmy & tee & s_ok),
            (17, iso & tee & s_ok),
            (18, iso & tee & hm_ok),
            (19, iso),
            (20, dmy),
            (21, f["yearless"]),
        ])
        return let(pattern, lambda n: build(n, a, b, c, hh, mi, ss, frac, f))

    def build(n, a, b, c, hh, mi, ss, frac, f):
        day_first = n.isin(5, 8, 9, 11, 15, 16, 20)
        zero = F.lit(0)
        year = F.when(n == 21, F.lit(1970)).when(day_first, c).otherwise(a)
        month = F.when(n == 21, f["dm_month"]).otherwise(b)
        day = F.when(n == 21, f["dm_day"]).when(day_first, a).otherwise(c)
        hour = F.when(n <= 18, hh).otherwise(zero)
        minute = F.when(n <= 18, mi).otherwise(zero)
        second = F.when(n <= 17, ss).otherwise(zero)
        milli = F.when(n <= 9, frac).otherwise(zero)
        offset = (
            F.when(n == 3, f["zone_named"]).when(n == 12, f["zone_rfc"])
            .when(n == 13, f["zone_iso"]).otherwise(zero)
        )
        secs = (second.cast("decimal(8,3)") + milli.cast("decimal(8,3)") / F.lit(1000)).cast("decimal(16,6)")
        local = F.try_make_timestamp(year, month, day, hour, minute, secs, F.lit("UTC"))
        micros = F.unix_micros(local) - offset.cast("bigint") * F.lit(60_000_000)
        instant = F.when(n > 0, F.timestamp_micros(micros))
        return F.struct(instant.alias("instant"), n.alias("pattern"))

    return let(text, with_text)


def parse_mixed(text: Column) -> ParsedTime:
    """Parse text with the first pattern that matches a prefix of it, no sentinel.

    One regular-expression pass extracts every field; cheap boolean tests then pick the
    first pattern whose literals, field ranges, calendar date and zone all hold, and one
    timestamp is built from that pattern's fields.
    """
    parsed = _parse_struct(text)
    return ParsedTime(instant=parsed["instant"], pattern=parsed["pattern"])


def in_1970(ts: Column) -> Column:
    """True when the instant lies in UTC year 1970."""
    us = F.unix_micros(ts)
    return (us >= 0) & (us < F.lit(_YEAR_1970_END_US))


def to_year_9999(ts: Column) -> Column:
    """The same month, day and time in year 9999 (for an instant in UTC year 1970)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(_SHIFT_1970_TO_9999_US))


def apply_sentinel(parsed: ParsedTime, sentinel: str | None = "every_1970") -> Column:
    """Apply the year-9999 sentinel rule to a parse result."""
    if sentinel is None:
        return parsed.instant
    if sentinel not in ("every_1970", "yearless_only"):
        raise ValueError(f"unknown sentinel rule {sentinel!r}")
    both = F.struct(parsed.instant.alias("ts"), parsed.pattern.alias("n"))

    def shift(p):
        cond = in_1970(p["ts"])
        if sentinel == "yearless_only":
            cond = cond & (p["n"] == 21)
        return F.when(cond, to_year_9999(p["ts"])).otherwise(p["ts"])

    return let(both, shift)


def _plain_instant(text: Column) -> Column:
    """The instant of a text in one of the regular spellings (``_PLAIN``), before the sentinel; null for all others.

    Every field stands at a fixed place there, so no expression has to look for it.
    """
    def number(start: int, length: int = 2) -> Column:
        return F.coalesce(F.substring(text, start, length).try_cast("int"), F.lit(0))

    day = F.when(F.substring(text, 3, 1) == "/", F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))) \
        .otherwise(F.substring(text, 1, 10)).try_cast("date")
    after = F.substring(text, 20, 1)
    milli = F.when(after == ".", F.translate(F.substring(text, 21, 3), "Z", "").try_cast("int")).otherwise(F.lit(0))
    shift = number(21) * 60 + number(-2)
    table = F.create_map(*[x for z in _ZONE_NAMES for x in (F.lit(z), F.lit(ZONE_OFFSETS[z]))])
    offset = F.when(after == "+", shift).when(after == "-", -shift) \
        .when(F.substring(text, 24, 1) == " ", F.try_element_at(table, F.substring(text, 25, 4))).otherwise(F.lit(0))
    seconds = F.unix_date(day).cast("bigint") * 86_400 + (number(12) * 60 + number(15) - offset) * 60 + number(18)
    return F.when(text.rlike(_PLAIN), F.timestamp_micros(seconds * 1_000_000 + milli * 1000))


def _other_instant(text: Column, sentinel: str | None) -> Column:
    """The final instant of a text that has no ``_plain_instant``, parsed in full if it begins like a date."""
    return F.when(text.rlike(_DATED), let(_parse_struct(text), lambda p: apply_sentinel_plain(ParsedTime(p["instant"], p["pattern"]), sentinel)))


def coerce_timestamp(text: Column, sentinel: str | None = "every_1970") -> Column:
    """Mixed-format text to a UTC TIMESTAMP with millisecond precision; null on failure."""
    def instant(t: Column) -> Column:
        plain = let(_plain_instant(t), lambda ts: apply_sentinel_plain(ParsedTime(ts, F.lit(0)), sentinel))
        return F.coalesce(plain, _other_instant(t, sentinel))

    return let(text, instant)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def coerce_date(text: Column, sentinel: str | None = "every_1970") -> Column:
    """Mixed-format text to the UTC DATE of its instant (the sentinel applies first)."""
    return utc_date(coerce_timestamp(text, sentinel))


def with_parsed(df, sources: dict, sentinel: str | None = "every_1970"):
    """Add one TIMESTAMP column per ``{output_name: text_column}``, by the rules of ``coerce_timestamp``.

    Generated code reads the regular spellings, column by column. All other texts of a row go through one
    parser together, so that the plan holds it once. Prefer this over the column form on large data.
    """
    plain = {out: F.col(f"_ts_{out}_plain") for out in sources}
    df = df.withColumns({f"_ts_{out}_src": src for out, src in sources.items()})
    df = df.withColumns({f"_ts_{out}_plain": _plain_instant(F.col(f"_ts_{out}_src")) for out in sources})
    others = F.array(*[F.when(ts.isNull(), F.col(f"_ts_{out}_src")) for out, ts in plain.items()])
    df = df.withColumns({"_ts_others": F.transform(others, lambda t: _other_instant(t, sentinel))})
    df = df.withColumns({out: F.coalesce(apply_sentinel_plain(ParsedTime(ts, F.lit(0)), sentinel), F.get("_ts_others", F.lit(i)))
                         for i, (out, ts) in enumerate(plain.items())})
    return df.drop("_ts_others", *[f"_ts_{out}_{part}" for out in sources for part in ("src", "plain")])


def apply_sentinel_plain(parsed: ParsedTime, sentinel: str | None = "every_1970") -> Column:
    """``apply_sentinel`` for plain column references (no binding needed)."""
    ts = parsed.instant
    if sentinel is None:
        return ts
    cond = in_1970(ts)
    if sentinel == "yearless_only":
        cond = cond & (parsed.pattern == 21)
    elif sentinel != "every_1970":
        raise ValueError(f"unknown sentinel rule {sentinel!r}")
    return F.when(cond, to_year_9999(ts)).otherwise(ts)
