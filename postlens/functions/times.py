"""Parsing and formatting of ISO-8601 times (the session runs in UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, optional time with optional fraction, optional 'Z' or numeric offset.
ISO_8601 = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
            r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
            r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z")


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; anything else, such as '2024' alone, to null.

    'Z' means UTC, an offset is converted to UTC, no offset is taken as UTC and
    a bare date is midnight.
    """
    return F.when(text.rlike(ISO_8601), text.try_cast("timestamp"))


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 text with a '+00:00' offset.

    The fraction of a second appears only when it is not zero, as six digits,
    which is how Python's ``isoformat`` spells it.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))) \
        .otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, fraction, F.lit("+00:00")))


def utc_timestamp(value) -> Column:
    """A literal timestamp; a naive datetime or a date is read as UTC."""
    import datetime as dt
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        text = value.isoformat(sep=" ")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp")
