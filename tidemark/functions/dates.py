"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta


def today() -> date:
    """Return the current UTC date, evaluated at call time."""
    return datetime.now(UTC).date()


def date_literal(day: date) -> str:
    """Format ``day`` as a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def days_before(end_date: date, days: int) -> date:
    """Return the start date of a trailing window, ``days`` days before ``end_date``."""
    return end_date - timedelta(days=days)


def week_start(date_expr: str) -> str:
    """Return the Sunday on or before a date."""
    return f"date_sub({date_expr}, pmod(unix_date({date_expr}) + 4, 7))"


def next_sunday(date_expr: str) -> str:
    """Return the Sunday on or after a date."""
    return f"date_add({date_expr}, pmod(3 - unix_date({date_expr}), 7))"


def add_weeks(date_expr: str, weeks: str) -> str:
    """Add the given number of weeks to a date."""
    return f"date_add({date_expr}, CAST(7 * ({weeks}) AS INT))"


def weeks_between(start: str, end: str) -> str:
    """Return the number of whole weeks from ``start`` to ``end``."""
    return f"CAST(datediff({end}, {start}) DIV 7 AS INT)"


def midnight_utc(date_expr: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(86400L * unix_date({date_expr}))"


def utc_date(timestamp_expr: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_expr}) / 86400) AS INT))"


def elapsed_micros(start: str, end: str) -> str:
    """Return the number of microseconds from timestamp ``start`` to timestamp ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"
