"""Column expressions shared by staging, marts and reports."""

from marketlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from marketlake.functions.time import (
    ISO_DATETIME_PATTERN,
    coerce_timestamp,
    day_of_week_sunday_zero,
    days_between,
    is_unreadable_timestamp,
    month_start,
    parse_iso_timestamp,
    shift_months,
    year_month_text,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "ISO_DATETIME_PATTERN",
    "coerce_timestamp",
    "day_of_week_sunday_zero",
    "days_between",
    "haversine_km",
    "is_unreadable_timestamp",
    "month_start",
    "parse_iso_timestamp",
    "shift_months",
    "year_month_text",
]
