"""Local scraper times to UTC, and strict validation of date and time text.

The scraper writes local wall-clock ``date`` and ``time`` fields. The jobs read
them at one fixed offset (-07:00 by default), whatever the row's ``timezone``
says, and compute on ``timestamp_ntz`` values so no result depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(date: str | Column) -> Column:
    """The date of a ``YYYY-MM-DD`` text that names a real day, else null."""
    d = _col(date)
    return F.when(d.rlike(DATE_TEXT), d.try_cast("date"))


def local_to_utc(date: str | Column, time: str | Column, offset_hours: float = -7) -> Column:
    """UTC instant (``timestamp_ntz``) of a local date and time at a fixed offset.

    Hour 24 is read as hour 0 of the same day. Text that is not a real
    ``YYYY-MM-DD`` date and ``HH:MM:SS`` time gives null instead of failing.
    """
    d, t = _col(date), _col(time)
    t = F.regexp_replace(t, r"^24:", "00:")
    local = F.when(d.rlike(DATE_TEXT) & t.rlike(TIME_TEXT),
                   F.concat_ws(" ", d, t).try_cast("timestamp_ntz"))
    minutes = int(round(-offset_hours * 60))
    return local + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))


def iso_utc_text(ts: str | Column) -> Column:
    """ISO text of a UTC ``timestamp_ntz``: ``YYYY-MM-DDTHH:MM[:SS]Z``, zero seconds left out."""
    text = F.regexp_replace(_col(ts).cast("string"), " ", "T")
    return F.concat(F.regexp_replace(text, r"(T[0-9]{2}:[0-9]{2}):00$", "$1"), F.lit("Z"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a UTC ``timestamp_ntz``."""
    return _col(ts).cast("date")


def epoch_ms_date(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms_timestamp(ms: str | Column) -> Column:
    """Instant (``timestamp``) of epoch milliseconds."""
    return F.timestamp_millis(_col(ms))
