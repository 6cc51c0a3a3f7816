"""The logical timestamp of a pipeline run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time


@dataclass(frozen=True)
class Clock:
    """A fixed timestamp used instead of the wall clock, so runs can be reproduced or backfilled.

    It determines load timestamps and the run date. It does not filter out later data.
    """

    now: datetime

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("a clock needs a time zone")

    @classmethod
    def system(cls) -> Clock:
        """Return a clock fixed at the current system time."""
        return cls(datetime.now(UTC))

    @classmethod
    def on(cls, run_date: date) -> Clock:
        """Return a clock fixed at midnight UTC at the start of `run_date`."""
        return cls(datetime.combine(run_date, time(), UTC))

    @property
    def today(self) -> date:
        """The run date, which is the UTC date of `now`."""
        return self.now.astimezone(UTC).date()


# Default as-of timestamp for saved queries when no clock is passed.
DEFAULT_CLOCK = Clock(datetime(2024, 6, 30, 5, 30, tzinfo=UTC))
