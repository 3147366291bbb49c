"""Event-time parsing for the feeds' text layouts.

Times are local clock times with no zone, so they are read into
``timestamp_ntz``: the result never depends on the session time zone,
impossible dates such as February 30 give NULL, and nothing raises on junk
text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanmove.sources import feeds as fd

# Strict pattern of each layout and, where the text is not already in the
# year-first form Spark casts, the replacement that rewrites it into that form.
_LAYOUTS = {
    fd.MDY_MINUTES: (r"^(\d{1,2})[-/](\d{1,2})[-/](\d{4}) (\d{1,2}):(\d{2})(:\d{2})?$",
                     "$3-$1-$2 $4:$5$6"),
    fd.ISO: (r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$", None),
    fd.YMD_MINUTES: (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}(:\d{2})?$", None),
    fd.YMD_SECONDS: (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", None),
}


def parse_local_time(text: Column, layout: str) -> Column:
    """Read ``text`` in ``layout`` as ``timestamp_ntz``; NULL when unreadable.

    A strict pattern gates the text, a single rewrite puts month-first text
    into year-first order, and a try-cast to ``timestamp_ntz`` reads it:
    seconds are kept (a missing seconds field reads as 0), and hours above
    23, minutes or seconds above 59 and impossible dates give NULL.
    """
    pattern, rewrite = _LAYOUTS[layout]
    canonical = text if rewrite is None else F.regexp_replace(text, pattern, rewrite)
    return F.when(text.rlike(pattern), canonical.try_cast("timestamp_ntz"))


def event_time(feed: fd.Feed) -> Column:
    """The parsed event time of a staged row of ``feed``."""
    return parse_local_time(F.col(feed.event_column), feed.time_layout)


def text_in_days(feed: fd.Feed, first: str, before: str) -> Column:
    """Whether the event time's text can lie in the days from ``first`` up to ``before``.

    Layouts of fixed width that start with the year sort as text, so this can be
    checked against the row-group statistics of a file before anything is parsed.
    It is true for all rows of other feeds, and parsing still decides.
    """
    if feed.time_layout not in (fd.ISO, fd.YMD_SECONDS):
        return F.lit(True)
    text = F.col(feed.event_column)
    return (text >= first) & (text < before)


def date_key(ts: Column) -> Column:
    """Date key of a local time."""
    return ts.cast("date")


def hour_key(ts: Column) -> Column:
    """Hour key (0-23) of a local time."""
    return F.hour(ts)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("SECOND", start, end)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def month_range(year: int, month: int) -> tuple[str, str]:
    """Half-open [first day, first day of next month) as ISO date strings."""
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01", f"{ny:04d}-{nm:02d}-01"
