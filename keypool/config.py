"""Parameters of the analysis.

Two frozen dataclasses hold every constant the jobs use, so a run over a
different window, package list or key holding only changes arguments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class DemandRules:
    """Which rows count as a customer needing a licence key on a day.

    start, end:     inclusive analysis window (UTC calendar days).
    locked_flag:    catalogue ``isDRM`` value of titles that need a key.
    sentinel_id:    placeholder customer id of the key-request log; never a
                    real customer, so it is removed from requests only.
    service_ids:    subscription packages that carry locked content.
    bad_dates:      "skip" ignores key requests whose Date text gives no day;
                    "fail" stops the job on the first such non-NULL text.
    """

    start: dt.date = dt.date(2020, 4, 3)
    end: dt.date = dt.date(2020, 6, 1)
    locked_flag: int = 1
    sentinel_id: int = 0
    # Packages that carry locked content.
    service_ids: tuple[int, ...] = (60, 89, 148, 149, 150, 154)
    bad_dates: str = "skip"

    def with_window(self, start: dt.date, end: dt.date) -> "DemandRules":
        return replace(self, start=start, end=end)


@dataclass(frozen=True)
class Capacity:
    """Key holding and the statistical settings of the capacity reports.

    held, quota:    keys currently held and the contracted maximum.
    k_sigma:        width of the sigma fences, in sample standard deviations.
    k_iqr:          Tukey fence multiplier of the inter-quartile range.
    buffer:         safety factor applied to ``mean + k_sigma * sd``.
    weekend_days:   ``dayofweek`` numbers of Saturday and Sunday (1 = Sunday).
    baseline_days:  Monday to Thursday, the baseline of the weekend premium.
    widths:         row counts of the trailing rolling means.
    cutover:        first day of the second period in the period comparison.
    tiers:          proposed holding levels of a phased drawdown.
    """

    held: int = 334_000
    quota: int = 380_000
    k_sigma: float = 2.0
    k_iqr: float = 1.5
    buffer: float = 1.2
    weekend_days: tuple[int, ...] = (1, 7)
    baseline_days: tuple[int, ...] = (2, 3, 4, 5)
    widths: tuple[int, int] = (7, 14)
    cutover: dt.date = dt.date(2020, 4, 23)
    # Labels of the two periods, before and from the cutover.
    period_labels: tuple[str, str] = ("Pre-Reopening (Lockdown)", "Post-Reopening")
    tiers: tuple[int, ...] = field(default=(334_000, 80_000, 40_000, 20_000))


DEFAULT_RULES = DemandRules()
DEFAULT_CAPACITY = Capacity()
