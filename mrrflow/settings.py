"""Run parameters shared by every job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Settings:
    """Parameters of a build.

    ``as_of`` is the last day the state tables cover; ``None`` means today in
    the reporting zone.  Lookbacks are in days; ``ltv_window_rows`` is the
    number of daily rows in the trailing ARPU / churn-rate frame.
    """

    reporting_timezone: str = "UTC"
    as_of: dt.date | None = None
    eod_incremental_lookback_days: int = 60
    reactivation_window_days: int = 60
    attribution_lookback_days: int = 30
    ltv_window_rows: int = 30

    def resolved_as_of(self) -> dt.date:
        if self.as_of is not None:
            return self.as_of
        try:
            from zoneinfo import ZoneInfo

            return dt.datetime.now(ZoneInfo(self.reporting_timezone)).date()
        except Exception:
            return dt.datetime.now(dt.timezone.utc).date()

    def with_as_of(self, as_of: dt.date) -> "Settings":
        return replace(self, as_of=as_of)


# The close of the delivered feeds' reporting period: every stored deliverable
# of the nightly build is computed as of this day.
REPORTING_CLOSE = Settings(as_of=dt.date(2026, 6, 30))
# The same close by the calendar days of the company's own time zone.
NEW_YORK_CLOSE = replace(REPORTING_CLOSE, reporting_timezone="America/New_York")
