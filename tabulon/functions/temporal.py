"""Time parsing and calendar features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of day counted as rush hour: the morning and the evening peak.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# Accepted reading-time layouts: "YYYY-MM-DD HH:MM:SS", the same with "T",
# and "YYYY/MM/DD HH:MM" (seconds 0). Anything else does not parse.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SLASH_TIME_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(text: Column | str) -> Column:
    """Parse a reading time to ``timestamp_ntz``; NULL when it does not parse.

    The layout is checked strictly first, then the canonical text is cast with
    ``try_cast`` so impossible dates (30 February, hour 25) become NULL rather
    than raising.
    """
    t = _col(text)
    canonical = (
        F.when(t.rlike(ISO_TIME_PATTERN),
               F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8)))
        .when(t.rlike(SLASH_TIME_PATTERN),
              F.concat(F.translate(F.substring(t, 1, 10), "/", "-"), F.lit(" "),
                       F.substring(t, 12, 5), F.lit(":00")))
    )
    return canonical.try_cast("timestamp_ntz")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday with Monday = 0 and Sunday = 6 (``dayofweek`` starts at Sunday = 1)."""
    return F.weekday(_col(ts))


def rush_hour_flag(ts: Column | str, hours: Sequence[int] = RUSH_HOURS) -> Column:
    """1 when the hour of ``ts`` is one of ``hours``, else 0 (whole hours only)."""
    return F.hour(_col(ts)).isin(list(hours)).cast("int")
