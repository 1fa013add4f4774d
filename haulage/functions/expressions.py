"""Scalar column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- text -----------------------------------------------------------------

def last_path_segment(url: Column | str) -> Column:
    """Text after the last '/': the whole text without '/', empty after a
    trailing '/', NULL for NULL."""
    return F.substring_index(col(url), "/", -1)


def concat_strict(*parts: Column | str) -> Column:
    """Concatenation that is NULL as soon as any part is NULL."""
    return F.concat(*[col(p) for p in parts])


def to_text(c: Column | str) -> Column:
    return col(c).cast("string")


def presence_flag(c: Column | str) -> Column:
    """'YES' when the value is present, otherwise 'NO'."""
    return F.when(col(c).isNotNull(), F.lit("YES")).otherwise(F.lit("NO"))


def non_blank(c: Column | str) -> Column:
    """True for a non-null, non-empty text."""
    return col(c).isNotNull() & (col(c) != F.lit(""))


def normalise_name(c: Column | str) -> Column:
    """Trim, collapse inner white space to one blank and lower-case (Unicode)."""
    return F.lower(F.trim(F.regexp_replace(col(c), r"(?U)\s+", " ")))


# --- two-valued comparison -------------------------------------------------

def same(a: Column | str, b: Column | str) -> Column:
    """Equality where a missing value on either side makes the test false."""
    return F.coalesce(col(a) == col(b), F.lit(False))


def differ(a: Column | str, b: Column | str) -> Column:
    """The negation of :func:`same`: true when either side is missing."""
    return ~same(a, b)


# --- numbers and money -----------------------------------------------------

def _zero_or_null(c: Column) -> Column:
    return c.isNull() | (c == 0)


def percentage_change(cur: Column | str, prev: Column | str) -> Column:
    """Relative change with the report's special cases.

    0 when both totals are 0 or missing, 1 when only the current one is
    positive, -1 when only the previous one is positive, otherwise
    (cur - prev) / prev, and NULL where that would divide by 0 or NULL.
    """
    cur, prev = col(cur), col(prev)
    ratio = F.try_divide((cur - prev).cast("double"), prev.cast("double"))
    return (
        F.when(_zero_or_null(prev) & _zero_or_null(cur), F.lit(0.0))
        .when(_zero_or_null(prev) & (cur > 0), F.lit(1.0))
        .when((prev > 0) & _zero_or_null(cur), F.lit(-1.0))
        .when(_zero_or_null(prev), F.lit(None).cast("double"))
        .otherwise(ratio)
    )


def amount_change(cur: Column | str, prev: Column | str) -> Column:
    """cur - prev, NULL when prev is NULL or 0."""
    cur, prev = col(cur), col(prev)
    return F.when(prev != 0, cur - prev)


def format_currency(x: Column | str, symbol: str = "€") -> Column:
    """Symbol, thousands separators and two decimals, e.g. '€-1,234.50'."""
    return F.concat(F.lit(symbol), F.format_number(col(x).cast("double"), 2))


def format_percent(x: Column | str) -> Column:
    """Ratio as a percentage with two decimals and no grouping, e.g. '-150.00%'."""
    text = F.format_number(col(x).cast("double") * F.lit(100.0), 2)
    return F.concat(F.regexp_replace(text, ",", ""), F.lit("%"))


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less time, read off its
    calendar fields so that the session time zone (and its daylight-saving
    gaps) cannot shift it."""
    t = col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in hours as a double, negative when end is earlier."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / F.lit(3_600_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """(end - start) in minutes as a double, negative when end is earlier."""
    return (ntz_micros(end) - ntz_micros(start)).cast("double") / F.lit(60_000_000.0)


# --- time ------------------------------------------------------------------

def month_key(ts: Column | str) -> Column:
    """Calendar month as 'yyyy-MM'. Formatting the date rather than the
    time keeps the session time zone out of it (a daylight-saving gap can
    move a wall time within its day, never to another month)."""
    return F.date_format(F.to_date(col(ts)), "yyyy-MM")


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def to_local_time(ts: Column | str, zone: str) -> Column:
    """Zone-less UTC time to zone-less wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col(ts))


def local_to_utc(ts: Column | str, zone: str) -> Column:
    """Zone-less wall-clock time in ``zone`` to zone-less UTC time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), col(ts))


def micros_to_ntz(micros: Column) -> Column:
    """The zone-less time ``micros`` microseconds after 1970-01-01 00:00,
    built from calendar fields (independent of the session time zone)."""
    day_us = F.lit(86_400_000_000)
    rest = F.pmod(micros, day_us)
    day = F.date_from_unix_date(((micros - rest) / day_us).cast("int"))
    seconds = (F.pmod(rest, F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (rest / F.lit(3_600_000_000)).cast("int"),
        (F.pmod(rest, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        seconds,
    )


def ntz_to_instant(ts: Column | str) -> Column:
    """A zone-less UTC time as an instant (TIMESTAMP), independent of the
    session time zone (needed where Spark wants TIMESTAMP, e.g. watermarks)."""
    return F.timestamp_micros(ntz_micros(ts))


def parse_admission_time(text: Column | str) -> Column:
    """Queue admission text in 'yyyy-MM-dd HH:mm' or 'dd.MM.yyyy HH:mm'
    (exact shapes) as a zone-less timestamp; anything else gives NULL."""
    t = col(text)
    iso = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})\z"
    dotted = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})\z"

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx).cast("int")

    def build(pattern: str, y: int, m: int, d: int) -> Column:
        return F.try_make_timestamp_ntz(
            part(pattern, y), part(pattern, m), part(pattern, d),
            part(pattern, 4), part(pattern, 5), F.lit(0).cast("decimal(8,6)"),
        )

    return (
        F.when(t.rlike(iso), build(iso, 1, 2, 3))
        .when(t.rlike(dotted), build(dotted, 3, 2, 1))
    )


def previous_day_label(today: Column | str) -> Column:
    """The day before ``today`` as 'dd.MM.yyyy' (report and file labels)."""
    return F.date_format(F.date_sub(col(today), 1), "dd.MM.yyyy")


def to_record(*cols: str) -> Column:
    """The named columns as one JSON object; NULLs are written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def flag_to_int(c: Column | str) -> Column:
    return col(c).cast("int")
