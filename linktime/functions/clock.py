"""Timestamp and tumbling-window helpers for times stored as epoch seconds."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, try_multiply, when

from linktime.functions.numbers import is_finite

# A window duration: integer seconds, or a string such as "100 seconds" or "1 hour 30 minutes".
Duration = int | str

WINDOW_SECONDS = 100
HOUR = 3600
DAY = 24 * HOUR

# A run covers one traffic day, which extends past midnight until the last trips end.
HOURS_PER_RUN = 30

_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": HOUR, "day": DAY, "week": 7 * DAY}
_DURATION_TERM_PATTERN = rf"([0-9]+)\s*({'|'.join(_UNIT_SECONDS)})s?\s*"


def duration_seconds(duration: Duration) -> int:
    """Parse a window duration to seconds. Raise ``ValueError`` unless it is a positive integer."""
    text = str(duration).strip().lower()
    if text.isdecimal():
        text += " seconds"
    seconds = sum(
        int(count) * _UNIT_SECONDS[unit]
        for count, unit in re.findall(_DURATION_TERM_PATTERN, text)
    )
    if not re.fullmatch(f"(?:{_DURATION_TERM_PATTERN})+", text) or seconds == 0:
        raise ValueError(
            f"not a window length: {duration!r}; write it like 100 or '5 minutes'"
        )
    return seconds


def event_time(time_col: str) -> Column:
    """Cast epoch seconds to a timestamp, truncated to microseconds; null if not finite."""
    return col(time_col).try_cast("timestamp")


def window_index(time_col: str, duration: Duration = WINDOW_SECONDS) -> Column:
    """Return the tumbling window index, counted from the epoch; null if the time is not finite."""
    return when(is_finite(time_col), floor(col(time_col) / duration_seconds(duration)))


def window_start(time_col: str, duration: Duration = WINDOW_SECONDS) -> Column:
    """Return the window start in epoch seconds. Windows are start-inclusive and end-exclusive."""
    return try_multiply(
        window_index(time_col, duration), lit(duration_seconds(duration))
    )


def hour_index(time_col: str) -> Column:
    """Return the number of whole hours since the epoch; null if the time is not finite."""
    return window_index(time_col, HOUR)
