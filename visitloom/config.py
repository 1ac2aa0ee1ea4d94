"""Run configuration for the feature job."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column

from visitloom.functions.times import midnight_lit


def parse_day(text: str) -> date:
    """Parse a ``YYYY-MM-DD`` date, rejecting any other format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


@dataclass(frozen=True)
class Period:
    """A range of whole UTC days from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(f"start {self.start} must lie before end {self.end}")

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def ending(cls, end: date, days: int) -> Period:
        return cls(end - timedelta(days), end)

    @classmethod
    def starting(cls, start: date, days: int) -> Period:
        return cls(start, start + timedelta(days))

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def last_day(self) -> date:
        return self.end - timedelta(1)

    def shifted(self, days: int) -> Period:
        return Period.starting(self.start + timedelta(days), self.days)

    def contains(self, timestamp: Column) -> Column:
        return (timestamp >= midnight_lit(self.start)) & (
            timestamp < midnight_lit(self.end)
        )


DEFAULT_PERIOD = Period(date(2018, 5, 7), date(2018, 5, 28))

# Visit days in the short window are stored as a bitmask in one 64-bit integer.
MAX_SHORT_DAYS = 63


@dataclass(frozen=True)
class RunConfig:
    """Configuration for one run of the feature job.

    Attributes:
        period: date range of the visits to include.
        as_of: reference date for account age; defaults to the end of the period.
        short_days: length of the trailing window for the ``_7d`` features.
        long_days: length of the trailing window for the ``_15d`` features.
        default_product: fallback for users who viewed no product.
        match_null_keys: whether null client, product or user keys match each other when imputing missing values.
    """

    period: Period = DEFAULT_PERIOD
    as_of: date | None = None
    short_days: int = 7
    long_days: int = 15
    default_product: str = "Product101"
    match_null_keys: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.short_days <= min(self.long_days, MAX_SHORT_DAYS):
            raise ValueError(
                f"short_days must lie between 1 and long_days, and not above {MAX_SHORT_DAYS}"
            )
        if self.period.days < self.long_days:
            raise ValueError(
                f"a period of {self.period.days} days is too short for {self.long_days}-day features"
            )

    @property
    def vintage_day(self) -> date:
        return self.as_of or self.period.end

    @property
    def short_window(self) -> Period:
        return Period.ending(self.period.end, self.short_days)

    @property
    def long_window(self) -> Period:
        return Period.ending(self.period.end, self.long_days)

    def shifted(self, days: int) -> RunConfig:
        """Return a copy with the period shifted by ``days``, keeping the reference date for account age."""
        return replace(self, period=self.period.shifted(days), as_of=self.vintage_day)


DEFAULT_RUN_CONFIG = RunConfig()
