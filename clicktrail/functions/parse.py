"""Column expressions that parse the raw, text-typed fields of the logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw event dates come as 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' (UTC).
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"
EVENT_TIME = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# A plain decimal number; casts alone also accept suffixes such as '12d'.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Browser times carry a full date and time; casts alone also accept '12:30' or '2026'.
CLIENT_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}"


def item_from_text(text: Column) -> Column:
    """Item id from free text: trimmed, read as a number and truncated toward zero.

    '12.0' and ' 12 ' give 12; empty text, 'n/a', 'NaN', '-' and infinities give null.
    Integer text is cast directly so that ids beyond 2**53 keep every digit.
    """
    trimmed = F.trim(text)
    trimmed = F.when(trimmed.rlike(NUMBER), trimmed)
    as_double = trimmed.try_cast("double")
    via_double = F.when(~F.isnan(as_double) & (F.abs(as_double) < F.lit(9.2e18)),
                        as_double.try_cast("bigint"))
    return F.coalesce(trimmed.try_cast("bigint"), via_double)


def event_time_from_text(text: Column) -> Column:
    """UTC timestamp from a date or date-time text; null unless it is a real calendar date.

    The pattern fixes the form, so that a cast, much faster than a format, reads nothing else.
    """
    return F.when(text.rlike(EVENT_TIME), text.try_cast("timestamp"))


def calendar_date_from_text(text: Column) -> Column:
    """The date part of a 'YYYY-MM-DD[ ...]' text when it is a real calendar date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(DATE_ONLY), F.try_to_date(head, "yyyy-MM-dd"))


def client_time_from_text(text: Column) -> Column:
    """Browser ISO-8601 time such as '2026-05-19T01:13:52.554752Z' as a timestamp."""
    return F.when(text.rlike(CLIENT_TIME), text.try_cast("timestamp"))
