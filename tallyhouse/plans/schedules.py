"""Refresh schedules and default business dates for jobs and reports."""

from dataclasses import dataclass
from datetime import date

from tallyhouse.sources.lake import Lake


@dataclass(frozen=True)
class Run:
    """A single refresh: the execution date written to dimension rows and the inclusive range of batches to read."""

    execution_date: date
    first_batch: date | None = None
    last_batch: date | None = None

    def view(self, lake: Lake) -> Lake:
        return lake.between(self.first_batch, self.last_batch)


# Accounting periods are closed through YEAR_END, and reports are generated on REPORT_DATE.
MID_YEAR = date(2023, 6, 30)
YEAR_END = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
REPORT_DATE = date(2024, 7, 1)

# Full load dates for the master tables.
FIRST_FULL_LOAD = date(2023, 1, 1)
SECOND_FULL_LOAD = date(2023, 10, 2)

SINGLE_RUN = Run(REPORT_DATE)

# One run for the closed year and one for all later batches.
YEAR_END_RUNS = (
    Run(NEW_YEAR, last_batch=YEAR_END),
    Run(REPORT_DATE, first_batch=NEW_YEAR),
)

# The second full load is processed in a separate run.
CATCH_UP_RUNS = (
    Run(date(2023, 10, 1), last_batch=date(2023, 10, 1)),
    Run(date(2023, 10, 3), first_batch=SECOND_FULL_LOAD, last_batch=SECOND_FULL_LOAD),
    Run(REPORT_DATE, first_batch=date(2023, 10, 3)),
)
