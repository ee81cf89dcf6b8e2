"""Column expressions shared by the jobs. All are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Status values a booking may hold.
BOOKING_STATUSES = ("new", "confirmed", "cancelled", "completed")
# Price bounds of a booking: strictly above 0 and strictly below 10^8.
PRICE_UPPER = 100000000


def full_name(first: str | Column, last: str | Column) -> Column:
    """first, one space, last; a NULL part counts as empty text."""
    return F.concat_ws("", F.coalesce(F.col(first) if isinstance(first, str) else first, F.lit("")),
                       F.lit(" "),
                       F.coalesce(F.col(last) if isinstance(last, str) else last, F.lit("")))


def seconds_to_hours(start: str, end: str) -> Column:
    """Signed length of a session in hours, as a double."""
    return (F.col(end) - F.col(start)).cast("double") / F.lit(3600.0)


def round_half_away(c: Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on magnitude)."""
    return F.round(c, scale)


def month_of(date_col: str | Column) -> Column:
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def time_of_day_text(seconds: str | Column) -> Column:
    """Seconds since midnight shown as HH:mm:ss."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s % 3600 / 60), s % 60)


def json_object_or_null(text: str | Column) -> Column:
    """The text parsed as a JSON object (map of raw JSON values), or NULL.

    NULL means the text is NULL, not valid JSON, or JSON but not an object.
    """
    t = F.col(text) if isinstance(text, str) else text
    is_object = F.coalesce(F.get_json_object(t, "$").isNotNull() & F.ltrim(t).startswith("{"), F.lit(False))
    keys = F.json_object_keys(t)
    return F.when(is_object & keys.isNotNull(), t)


def json_has_key(text: Column, key: str) -> Column:
    """True when the JSON object text has ``key`` at top level, even if null."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(key)), F.lit(False))


def row_image(columns: list[str], source: str | None = None) -> Column:
    """A row as a JSON object text, NULL fields kept, microsecond timestamps."""
    prefix = f"{source}." if source else ""
    struct = F.struct(*[F.col(prefix + c).alias(c) for c in columns])
    return F.to_json(struct, {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    })


def money_or_null(text: Column) -> Column:
    """Decimal text rounded half away from zero to cents, NULL when not a number."""
    return F.round(text.try_cast(T.DecimalType(38, 10)), 2)
