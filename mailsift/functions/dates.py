"""Sent-time parsing.

``time_sent`` is the untrimmed text after the first ``;`` of an
``X-Received`` header, e.g. `` Mon, 23 Sep 2024 15:51:09 -0700 (PDT)``. The
weekday and the zone comment are ignored: the first match of SENT_TIME_PATTERN
is read as day, English month abbreviation, year, time and numeric UTC offset.
A named zone (``GMT``), a host name, an impossible date (31 Feb) or no match
gives null.

* ``sent_ts``  - the instant, as a UTC timestamp;
* ``sent_day`` - midnight of that date at the header's own offset, as a UTC
  instant (null whenever ``sent_ts`` is null).

Both are built-in expressions (regexp_extract + try_to_timestamp), so they run
inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, month abbreviation, year; time; numeric offset.
SENT_TIME_PATTERN = r"(\d{1,2} [A-Za-z]{3} \d{4}) (\d{1,2}:\d{1,2}:\d{1,2}) ([+-]\d{4})"


def _group(text: Column, idx: int) -> Column:
    g = F.regexp_extract(text, SENT_TIME_PATTERN, idx)
    return F.when(g != "", g)


def sent_ts(text: Column) -> Column:
    return F.try_to_timestamp(_group(text, 0), F.lit("d MMM yyyy H:m:s Z"))


def sent_day(text: Column) -> Column:
    day = F.try_to_timestamp(F.concat_ws(" ", _group(text, 1), _group(text, 3)),
                             F.lit("d MMM yyyy Z"))
    return F.when(sent_ts(text).isNotNull(), day)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
