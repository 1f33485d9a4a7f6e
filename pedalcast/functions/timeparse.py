"""Parsing of wall-clock time text into ``timestamp_ntz`` hours.

All times in the inputs are local wall-clock text with no zone.  They are parsed into
``timestamp_ntz`` values built field by field with ``try_make_timestamp_ntz``, so the
session time zone and daylight saving never shift a value, and an impossible date such
as 30 February gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO form: YYYY-MM-DD, then T or one space, then HH:MM with optional :SS and fraction.
ISO_START = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?$"
# US form: M/D/YYYY, one space, H:MM with optional :SS.
US_START = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"
# Weather report time: YYYY-MM-DD, T or a space, HH:MM:SS.
ISO_REPORT = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})$"


# White space removed around start-time text.
BLANKS = " \t\r\n\f\u000b"


def strip_blank(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(c, F.lit(BLANKS))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``).

    Keeps a costly intermediate (trimmed text, its digit runs) from being recomputed
    when the result is referenced several times, even after the optimizer inlines the
    whole expression into a pushed-down filter.
    """
    return F.transform(F.array(value), body)[0]


def _digit_runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(\d+)"), 1)


def _parts(runs: Column, order: tuple[int, int, int, int, int, int]) -> Column:
    """Struct of integer date-time parts picked from the digit runs by position."""
    names = ["y", "mo", "d", "h", "mi", "s"]
    return F.struct(*[F.try_element_at(runs, F.lit(i)).cast("int").alias(n) for n, i in zip(names, order)])


def _hour_of(p: Column, keep_minutes: bool = False) -> Column:
    """Timestamp of the parts struct, null unless it is a real date-time.

    Minutes and seconds are validated; with ``keep_minutes`` False the result is the
    start of the hour.
    """
    sec = F.coalesce(p["s"], F.lit(0))
    ok = p["mi"].between(0, 59) & sec.between(0, 59) & p["h"].between(0, 23)
    mi = p["mi"] if keep_minutes else F.lit(0)
    ss = sec if keep_minutes else F.lit(0)
    return F.when(ok, F.try_make_timestamp_ntz(p["y"], p["mo"], p["d"], p["h"], mi, ss))


def _iso_parts(t: Column) -> Column:
    """Parts of text already known to have the ISO shape, read at fixed positions."""
    def at(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    return F.struct(
        at(1, 4).alias("y"), at(6, 2).alias("mo"), at(9, 2).alias("d"), at(12, 2).alias("h"),
        at(15, 2).alias("mi"), F.when(F.length(t) >= 19, at(18, 2)).alias("s"),
    )


def _us_parts(t: Column) -> Column:
    """Parts of text already known to have the M/D/YYYY H:MM[:SS] shape."""

    def from_pieces(a: Column) -> Column:
        def at(i: int) -> Column:
            return F.try_element_at(a, F.lit(i)).cast("int")

        return F.struct(at(3).alias("y"), at(1).alias("mo"), at(2).alias("d"), at(4).alias("h"),
                        at(5).alias("mi"), at(6).alias("s"))

    return _let(F.split(t, r"[/ :]"), from_pieces)


def start_hour(raw: Column) -> Column:
    """Trip start text -> start of its wall-clock hour (timestamp_ntz), null when invalid.

    Accepts ``YYYY-MM-DD[T ]HH:MM[:SS[.fff]]`` and ``M/D/YYYY H:MM[:SS]`` after trimming
    surrounding white space; anything else, including impossible calendar values such as
    ``2023-02-30`` or hour 25, is null.  ISO text, the common form, is read at fixed
    positions with cheap string functions that stay in generated code; only the rarer
    US form binds its regex split once in a lambda.
    """
    t = strip_blank(raw)
    return F.when(t.rlike(ISO_START), _hour_of(_iso_parts(t))).when(
        t.rlike(US_START), _let(_us_parts(t), lambda p: _hour_of(p))
    )


def trip_time(raw: Column) -> Column:
    """Trip time text -> its exact moment (timestamp_ntz), cut to microseconds; null where :func:`start_hour` is."""
    def parse(t: Column) -> Column:
        fraction = F.coalesce(F.concat(F.lit("0."), F.substring(t, 21, 6)).try_cast("decimal(18,6)"), F.lit(0))
        iso = _let(_iso_parts(t), lambda p: _hour_of(p, keep_minutes=True)) + F.make_dt_interval(secs=fraction)
        return F.when(t.rlike(ISO_START), iso).when(t.rlike(US_START), _let(_us_parts(t), lambda p: _hour_of(p, keep_minutes=True)))

    return _let(strip_blank(raw), parse)


def report_time(raw: Column) -> Column:
    """Weather report time ``YYYY-MM-DD[T ]HH:MM:SS`` -> exact timestamp_ntz, or null."""

    def on_runs(runs: Column) -> Column:
        return _let(_parts(runs, (1, 2, 3, 4, 5, 6)), lambda p: _hour_of(p, keep_minutes=True))

    return F.when(raw.rlike(ISO_REPORT), _let(_digit_runs(raw), on_runs))


def wall_clock_hours(ts: Column, origin_date: str) -> Column:
    """Whole wall-clock hours from midnight of ``origin_date`` to ``ts`` (timestamp_ntz).

    Built from the calendar date and the hour field, so no session time zone takes part:
    the hour a daylight-saving switch skips still counts as one hour.
    """
    days = F.datediff(F.to_date(ts), F.lit(origin_date).cast("date"))
    return days.cast("long") * F.lit(24) + F.hour(ts).cast("long")


def floor_to_hour(ts: Column) -> Column:
    """Truncate a timestamp_ntz to the start of its wall-clock hour (no zone involved)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )
