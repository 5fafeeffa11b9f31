"""Date arithmetic that is independent of the session time zone.

Dates collected from the data are represented as *epoch days* (days since 1970-01-01), because
sentinel dates such as 9999-12-31 overflow Python's ``date`` as soon as a day is added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date


def week_start(day: str) -> str:
    """Truncate a date to the Monday of its week."""
    return f"trunc({day}, 'week')"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def date_literal(day: date | int | None) -> str:
    """Convert a Python date or an epoch day to a constant SQL expression."""
    if isinstance(day, date):
        return f"DATE '{day.isoformat()}'"
    return f"date_from_unix_date({'NULL' if day is None else int(day)})"


def in_dates(column: str, days: Iterable[int]) -> str:
    """Build an ``IN`` predicate on constant dates, which lets Spark prune partitions and row groups."""
    return _in_list(column, [date_literal(day) for day in sorted(set(days))])


def in_weeks(column: str, days: Iterable[int]) -> str:
    """Like ``in_dates``, but match the Monday of each day's week."""
    return _in_list(
        column, [week_start(date_literal(day)) for day in sorted(set(days))]
    )


def in_ranges(
    column: str,
    ranges: Iterable[tuple[int, int]],
    to_literal: Callable[[int], str] = date_literal,
) -> str:
    """Like ``in_dates``, for inclusive ranges of epoch days or other integers. Merges overlapping/adjacent ranges."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    predicates = [
        f"{column} BETWEEN {to_literal(start)} AND {to_literal(end)}"
        for start, end in merged
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def _in_list(column: str, literals: list[str]) -> str:
    return f"{column} IN ({', '.join(literals)})" if literals else "false"
