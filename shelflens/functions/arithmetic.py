"""Sums, ratios and means for reports: exact arithmetic, rounding half away from zero, and safe division."""

from __future__ import annotations

from decimal import Decimal

_SCORE_SCALE = 10_000  # Scores are stored with four decimal places


def filtered_agg(aggregate: str, where: str | None) -> str:
    """Add a ``FILTER`` clause to an aggregate expression, or return it unchanged if ``where`` is None."""
    return aggregate if where is None else f"{aggregate} FILTER (WHERE {where})"


def total(value: str, where: str | None = None) -> str:
    """Sum ``value``, treating nulls and empty input as 0."""
    return f"coalesce({filtered_agg(f'sum({value})', where)}, 0)"


def rounded_divide(
    numerator: str, divisor: str, places: int = 2, factor: int = 1
) -> str:
    """Return ``factor * numerator / divisor`` rounded to ``places`` decimals, or null if the divisor is 0 or null.

    Doubles can misrepresent rounding ties (23/160 comes out just under 14.375%), and decimal division
    causes double rounding. Integer division with one extra digit avoids both problems.
    """
    scale = 10 ** (places + 1)
    truncated = f"CAST({numerator} AS DECIMAL(31, 3)) * {factor * scale} DIV nullif({divisor}, 0)"
    return f"CAST(({truncated}) * {Decimal(1) / scale} AS DECIMAL(15, {places}))"


def percent_or_null(part: str, whole: str) -> str:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimals, or null if undefined."""
    return rounded_divide(part, whole, factor=100)


def percent(part: str, whole: str) -> str:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimals, or 0 if undefined."""
    return f"coalesce({percent_or_null(part, whole)}, 0)"


def divide_or_zero(part: str, whole: str) -> str:
    """Return the unrounded quotient as a double, or 0 if undefined."""
    return f"coalesce(try_divide(CAST({part} AS DOUBLE), {whole}), 0)"


def scaled_score_sum(score: str, where: str | None = None) -> str:
    """Sum scores as scaled integers, so that unlike a double sum the result is independent of order and partitioning.

    Scores have nine digits, so converting via a double is exact and much cheaper than decimal multiplication.
    """
    return filtered_agg(f"sum(BIGINT(rint(DOUBLE({score}) * {_SCORE_SCALE})))", where)


def mean_from_scaled_sum(scaled_sum: str, count: str) -> str:
    """Return the unrounded mean of ``count`` scores from their ``scaled_score_sum``, or null if there are none."""
    return f"{scaled_sum} / nullif({count} * {_SCORE_SCALE}, 0)"


def mean_score(score: str, where: str | None = None) -> str:
    """Return the unrounded mean score as a double, or null if there are no values."""
    return mean_from_scaled_sum(
        scaled_score_sum(score, where), filtered_agg(f"count({score})", where)
    )


def weighted_mean(value: str, weight: str) -> str:
    """Return the weighted mean of doubles, rounded to two decimals, or 0 if the total weight is 0 or null.

    A null value counts as 0 with its full weight. The intermediate cast to nine decimals removes
    floating-point noise so that ties round correctly.
    """
    mean = divide_or_zero(f"sum({value} * {weight})", f"sum({weight})")
    return f"CAST(CAST({mean} AS DECIMAL(30, 9)) AS DECIMAL(15, 2))"
