"""Parameters of the standard daily run.

``as_of`` is the run's reference time; the company is the contractor whose
watchlist is built; the prefix starts report titles and file names.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunParameters:
    as_of: str = "2025-01-15 12:00:00"
    batch_id: str = "20250115_120000"
    company: str = "Main Pit Contractor"
    title_prefix: str = "SAFETY"
    max_report_rows: int = 30
    trend_first_day: dt.date = dt.date(2024, 11, 4)
    trend_last_day: dt.date = dt.date(2025, 2, 2)
    # Archives whose export date is before this day form the first batch
    # when two successive fact batches are replayed.
    second_batch_from: str = "20250101"
    # Take only archives exported and rosters fetched before this day
    # (yyyy-mm-dd); None takes everything.
    delivered_before: str | None = None
    # Fail before any write when a row has an impossible time or an
    # unreadable due date, instead of listing it as a reject.
    strict: bool = False


DEFAULT_RUN = RunParameters()
# The run before the default one, over what had been delivered by then.
YEAR_END_RUN = RunParameters(as_of="2024-12-31 12:00:00", batch_id="20241231_120000",
                             delivered_before="2025-01-01")
