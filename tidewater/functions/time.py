"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp_literal(value) -> Column:
    """A timestamp literal from a ``datetime`` (naive means UTC) or ISO text with a zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(_epoch_micros(value)))


def _epoch_micros(value: dt.datetime) -> int:
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_date_literal(value) -> Column:
    """A date literal from a ``date`` or ISO 'YYYY-MM-DD' text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def days_open(created, closed, as_of) -> Column:
    """Fractional days from ``created`` to ``closed`` (or ``as_of`` while still open).

    Both instants are truncated to whole seconds first; negative spans are kept.
    """
    end = F.coalesce(_col(closed), as_timestamp_literal(as_of) if not isinstance(as_of, Column) else as_of)
    return (F.unix_seconds(end) - F.unix_seconds(_col(created))) / F.lit(86400.0)


def millis_to_timestamp(millis, keep_millis: bool = False) -> Column:
    """The instant ``millis`` milliseconds after the epoch, truncated down to the second unless
    ``keep_millis``."""
    m = _col(millis)
    if keep_millis:
        return F.timestamp_millis(m)
    return F.timestamp_seconds(F.floor(m / F.lit(1000)))
