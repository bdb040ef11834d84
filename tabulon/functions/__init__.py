"""Column expressions shared by the operators and jobs."""

from tabulon.functions.numeric import nan_to_null, round_half_even, scaled_int
from tabulon.functions.temporal import (
    RUSH_HOURS, hour_of_day, parse_reading_time, rush_hour_flag, weekday_monday0,
)

__all__ = [
    "nan_to_null", "round_half_even", "scaled_int", "RUSH_HOURS", "hour_of_day",
    "parse_reading_time", "rush_hour_flag", "weekday_monday0",
    
]
