"""Clock, calendar and elapsed-time expressions.

All functions assume a UTC session (see :func:`isobar.session.configure`): text stamps
are UTC and local wall-clock hours are converted to instants with an explicit zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Text formats: ISO load stamp in UTC with whole seconds, and a local hour label.
STAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
STAMP_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
LOCAL_HOUR_PATTERN = "yyyy-MM-dd'T'HH:mm"
LOCAL_HOUR_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:00$"
DAY_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A trigger date: Y-M-D, optionally followed by one or more spaces and h:m:s.
TRIGGER_DATE_REGEX = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( +[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$"


def to_utc_datetime(as_of: str | datetime) -> datetime:
    """Parse a clock value; naive values are taken as UTC."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def clock(as_of: str | datetime | None = None) -> Column:
    """The run's clock as a timestamp literal, or ``current_timestamp()`` when None.

    A literal built from epoch microseconds does not depend on the session zone and is
    constant-folded, so every row and every retried task sees the same instant.
    """
    if as_of is None:
        return F.current_timestamp()
    dt = to_utc_datetime(as_of)
    micros = int((dt - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def local_date_text(as_of: str | datetime, tz: str) -> str:
    """The calendar date of ``as_of`` in zone ``tz`` as ``yyyy-MM-dd`` (a driver-side constant)."""
    from zoneinfo import ZoneInfo

    return to_utc_datetime(as_of).astimezone(ZoneInfo(tz)).strftime("%Y-%m-%d")


def local_hour_text(as_of: str | datetime, tz: str) -> str:
    """The local hour label ``yyyy-MM-ddTHH:00`` of ``as_of`` in zone ``tz``."""
    from zoneinfo import ZoneInfo

    return to_utc_datetime(as_of).astimezone(ZoneInfo(tz)).strftime("%Y-%m-%dT%H:00")


def date_in_zone(ts: Column, tz: str) -> Column:
    """The calendar date of instant ``ts`` in zone ``tz`` (a zoned ``current_date``)."""
    return F.to_date(F.from_utc_timestamp(ts, tz))


def lookback_window(as_of: Column, days_back: int) -> tuple[Column, Column]:
    """ISO ``(start_date, end_date)`` text: the UTC date of ``as_of`` minus ``days_back``, and that date."""
    end = F.to_date(as_of)
    return (
        F.date_format(F.date_sub(end, days_back), "yyyy-MM-dd"),
        F.date_format(end, "yyyy-MM-dd"),
    )


def split_date_hour(ts_text: Column) -> tuple[Column, Column]:
    """Date (first 10 characters) and hour of day (characters 12-13) of a local hour label."""
    return F.substring(ts_text, 1, 10), F.substring(ts_text, 12, 2).try_cast("bigint")


def parse_stamp(text: Column) -> Column:
    """Strict ``yyyy-MM-ddTHH:mm:ss`` UTC text to a timestamp; NULL when malformed or impossible."""
    return F.when(text.rlike(STAMP_REGEX), F.try_to_timestamp(text, F.lit(STAMP_PATTERN)))


def is_local_hour_label(text: Column) -> Column:
    """True when ``text`` is ``yyyy-MM-ddTHH:00`` with a real date and an hour 00 to 23."""
    return F.coalesce(
        text.rlike(LOCAL_HOUR_REGEX) & F.try_to_timestamp(text, F.lit(LOCAL_HOUR_PATTERN)).isNotNull(),
        F.lit(False),
    )


def local_hour_instant(text: Column, tz: str) -> Column:
    """Read a local wall-clock label ``yyyy-MM-ddTHH:mm`` in zone ``tz`` as an instant."""
    return F.to_utc_timestamp(F.try_to_timestamp(text, F.lit(LOCAL_HOUR_PATTERN)), tz)


def first_instant(text: Column, tz: str) -> Column:
    """The instant at which the local hour ``yyyy-MM-ddTHH:00`` first begins in zone ``tz``.

    NULL for other text and for an hour that the clocks skip, which does not come back from
    UTC as it went; an hour that occurs twice means its first occurrence.
    """
    local = F.when(is_local_hour_label(text), F.try_to_timestamp(text, F.lit(LOCAL_HOUR_PATTERN)))
    instant = F.to_utc_timestamp(local, tz)
    return F.when(F.from_utc_timestamp(instant, tz) == local, instant)


def parse_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text of a real day as a date; NULL otherwise."""
    return F.when(text.rlike(DAY_REGEX), cast_text_date(text, strict=False))


def parse_trigger_date(text: Column, strict: bool = False) -> Column:
    """Parse ``Y-M-D`` or ``Y-M-D h:m:s`` (1-2 digit fields, 4-digit year from 0001) as UTC.

    One or more spaces may separate date and time. A ``T`` separator, fractions,
    trailing spaces, missing seconds, impossible dates and year 0000 give NULL or, if
    ``strict``, an error that names the text.
    """
    if strict:
        unreadable = F.concat(F.lit("unreadable date: "), F.coalesce(text, F.lit("NULL")))
        return F.coalesce(parse_trigger_date(text), F.raise_error(unreadable).cast("timestamp"))
    single = F.regexp_replace(text, " +", " ")
    with_time = F.try_to_timestamp(single, F.lit("yyyy-M-d H:m:s"))
    date_only = F.try_to_timestamp(single, F.lit("yyyy-M-d"))
    ok = text.rlike(TRIGGER_DATE_REGEX) & ~text.startswith("0000")
    return F.when(ok, F.when(F.instr(single, " ") > 0, with_time).otherwise(date_only))


def duration_parts(start: Column, end: Column) -> dict[str, Column]:
    """``end - start`` as whole days (rounded down) and a never-negative remainder.

    Returns ``dias``, ``horas``, ``minutos``, ``segundos``: one second in the future is
    -1 days, 23:59:59. Pure integer arithmetic on microseconds, no Python.
    """
    u = F.unix_micros(end) - F.unix_micros(start)
    day = F.lit(MICROS_PER_DAY)
    rem = F.pmod(u, day)
    secs = F.floor(rem / F.lit(MICROS_PER_SECOND)).cast("bigint")
    return {
        # (u - rem) is a whole number of days; round() absorbs double rounding far from 1970.
        "dias": F.round((u - rem) / day).cast("bigint"),
        "horas": F.floor(secs / 3600).cast("bigint"),
        "minutos": F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("bigint"),
        "segundos": F.pmod(secs, F.lit(60)).cast("bigint"),
    }


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text with a ``+00:00`` offset; microseconds only when non-zero."""
    frac = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(frac == 0, F.concat(base, F.lit("+00:00"))).otherwise(
        F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0"), F.lit("+00:00"))
    )


def elapsed_struct(ts: Column, now: Column) -> Column:
    """The elapsed-time record of one timestamp at clock ``now``.

    Fields: ``diff_date`` and ``ahora_utc`` as ISO text with offset, then ``dias``,
    ``horas``, ``minutos``, ``segundos`` as from :func:`duration_parts`.
    """
    parts = duration_parts(ts, now)
    return F.struct(
        iso_utc_text(ts).alias("diff_date"),
        iso_utc_text(now).alias("ahora_utc"),
        *[v.alias(k) for k, v in parts.items()],
    )


def cast_text_date(text: Column, strict: bool = True) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date: strict raises on malformed text, lenient gives NULL."""
    return text.cast("date") if strict else text.try_cast("date")


def assume_utc(col: Column, data_type) -> Column:
    """An instant from a timestamp column: wall-clock ``TIMESTAMP_NTZ`` values are taken as
    UTC (the cast reads them in the session zone, which the jobs set to UTC),
    ``TIMESTAMP`` values keep their instant (dispatch on the column's type)."""
    from pyspark.sql import types as T

    if isinstance(data_type, T.TimestampNTZType):
        return col.cast("timestamp")
    if isinstance(data_type, T.TimestampType):
        return col
    raise TypeError(f"not a timestamp type: {data_type}")


def elapsed_since(df, column: str, as_of=None, default: str = "1970-01-01 00:00:00") -> Column:
    """The elapsed-time record of ``df[column]`` at clock ``as_of`` for every row.

    Text is parsed as a trigger date (``Y-M-D`` or ``Y-M-D h:m:s``, UTC; NULL stands for
    the ``default``), ``TIMESTAMP_NTZ`` is taken as UTC and ``TIMESTAMP`` is used as is.
    Unreadable text gives a NULL record.
    """
    from pyspark.sql import types as T

    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        ts = parse_trigger_date(F.coalesce(c, F.lit(default)))
    else:
        ts = assume_utc(c, dtype)
    return F.when(ts.isNotNull(), elapsed_struct(ts, clock(as_of)))
