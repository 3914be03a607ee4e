"""Calendar month helpers and the month ranges that jobs process."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

EPOCH = date(1970, 1, 1)


def month_of(value: date | str) -> date:
    """Return the first day of the month for a date or a `yyyy-MM` string."""
    day = datetime.strptime(value, "%Y-%m") if isinstance(value, str) else value
    return date(day.year, day.month, 1)


def month_after(month: date) -> date:
    """Return the first day of the following month."""
    return month_of(month_of(month) + timedelta(days=31))


@dataclass(frozen=True)
class Period:
    """A range of whole months, from the date `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    @classmethod
    def of(
        cls, first_month: date | str, last_month: date | str | None = None
    ) -> Period:
        """Create a period from `first_month` to `last_month`, both inclusive."""
        first = month_of(first_month)
        last = month_of(last_month or first_month)
        if last < first:
            raise ValueError(
                f"The period ends in {last:%Y-%m}, before its start {first:%Y-%m}"
            )
        return cls(first, month_after(last))

    @property
    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]

    @property
    def months(self) -> list[date]:
        return [day for day in self.days if day.day == 1]

    @property
    def hours(self) -> range:
        """The period's hours, counted from the Unix epoch as in `functions.times.epoch_hour`."""
        return range((self.start - EPOCH).days * 24, (self.end - EPOCH).days * 24)


# Default date ranges for jobs.
DEFAULT_PERIOD = Period.of("2023-01", "2023-05")
DEFAULT_HOURLY_MONTH = date(2023, 5, 1)
