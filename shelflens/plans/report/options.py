"""Per-report request parameters and the options shared by all reports in a run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from typing import Literal


@dataclass(frozen=True)
class ReportRequest:
    """The parameters of a single report.

    ``category`` and ``brand`` are compared as given with lower-cased data, so they must be lower
    case already. The current period is ``period_start`` through ``as_of``.
    """

    client_id: int | None
    channel_id: int | None
    category: str | None
    brand: str | None
    as_of: date | None
    period_start: date | None


@dataclass(frozen=True)
class ReportOptions:
    """Run-level settings. The defaults produce the standard report.

    Attributes:
        lookback_days: Number of days read before ``as_of``, in addition to ``as_of`` itself,
            regardless of the report's periods.
        previous_days: Length of the previous period in days.
        equal_periods: Ignore the two settings above, make the previous period as long as the
            current one and read exactly those two periods.
        rivals: Number of competitor brand ranks to show, using dense ranking.
        subcategories: Number of sub-categories to show.
        leaders: Number of brand ranks to show per sub-category, using dense ranking.
        products: Number of products to show.
        paid_index_base: Which peer maximum is the denominator of the paid impressions index. The
            standard report uses the organic maximum, so its paid index can exceed 100.
        generated_at: Timestamp recorded on the reports. Defaults to the time of the run.
    """

    lookback_days: int = 28
    previous_days: int = 7
    equal_periods: bool = False
    rivals: int = 3
    subcategories: int = 3
    leaders: int = 5
    products: int = 5
    paid_index_base: Literal["organic", "paid"] = "organic"
    generated_at: datetime | None = None

    def __post_init__(self) -> None:
        for name in (
            "lookback_days",
            "previous_days",
            "rivals",
            "subcategories",
            "leaders",
            "products",
        ):
            value = getattr(self, name)
            if not isinstance(value, int) or value < 1:
                raise ValueError(
                    f"{name} must be a positive whole number, not {value!r}"
                )
        if self.paid_index_base not in ("organic", "paid"):
            raise ValueError(
                f"paid_index_base must be 'organic' or 'paid', not {self.paid_index_base!r}"
            )

    @property
    def previous_start(self) -> str:
        """SQL expression for the first day of a request's previous period."""
        days = (
            "datediff(as_of, period_start) + 1"
            if self.equal_periods
            else self.previous_days
        )
        return f"date_sub(period_start, {days})"

    @property
    def window_start(self) -> str:
        """SQL expression for the first day of a request's lookback window."""
        return (
            self.previous_start
            if self.equal_periods
            else f"date_sub(as_of, {self.lookback_days})"
        )
