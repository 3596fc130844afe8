"""Calendar SQL expressions. Predicates evaluate to false, not null, for a null date."""

from __future__ import annotations

from paystrata.functions.sql import literal, is_in
from paystrata.settings import CalendarSettings

_DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def on_weekend(date: str) -> str:
    return f"coalesce(weekday({date}) >= 5, false)"


def is_payday_period(date: str, calendar: CalendarSettings) -> str:
    return is_in(f"dayofmonth({date})", calendar.payday_days)


def is_lebaran(date: str, calendar: CalendarSettings) -> str:
    return f"coalesce({date} >= {literal(calendar.lebaran_start)} AND {date} <= {literal(calendar.lebaran_end)}, false)"


def year_month(date: str) -> str:
    """Build an expression that formats a date as ``yyyy-MM``, e.g. 2024-03."""
    return f"substr(string({date}), 1, 7)"


def day_name(date: str) -> str:
    return f"get({literal(_DAY_NAMES)}, weekday({date}))"
