"""Snapshot dates and trailing windows, defined relative to a job's run day."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

DEFAULT_RUN_DAY = date(2024, 7, 1)
HISTORY_DAYS = 61

# The run day is incomplete, so yesterday is the test day and earlier days are used for training.
YESTERDAY = 1
HISTORY_OFFSETS = range(YESTERDAY, HISTORY_DAYS + 1)
TRAINING_OFFSETS = range(YESTERDAY + 1, HISTORY_DAYS + 1)

# Lengths of the nested trailing windows as multiples of the span, keyed by column suffix.
TRAILING_WINDOWS = {"n": 1, "2n": 2, "3n": 3, "4n": 4}


@dataclass(frozen=True)
class Snapshots:
    """A set of snapshot dates and their window configuration.

    Attributes:
        run_day: The job's logical date. Jobs never read the clock, so runs are reproducible.
        offsets: Days before the run day; 1 is yesterday. Order and duplicates are ignored.
        span: N, the length in days of the shortest trailing window.
        closed_days: Whether a window includes its ending midnight, matching the warehouse
            features. If so, a row timestamped at midnight counts towards both days.
        own_weekday: Whether `day_of_week` comes from each snapshot date rather than yesterday.
    """

    run_day: date = DEFAULT_RUN_DAY
    offsets: Sequence[int] = HISTORY_OFFSETS
    span: int = 1
    closed_days: bool = True
    own_weekday: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "offsets", tuple(sorted(set(self.offsets), reverse=True))
        )
        if not self.offsets:
            raise ValueError("at least one day offset is needed")
        if self.offsets[-1] < 0:
            raise ValueError(f"day offsets cannot be negative, got {self.offsets[-1]}")
        if self.span < 1:
            raise ValueError(f"the span must be at least one day, got {self.span}")

    @classmethod
    def last_days(cls, run_day: date, days: int) -> "Snapshots":
        """Create snapshots for the last `days` days before the run day, as half-open intervals."""
        return cls(run_day, range(YESTERDAY, days + 1), closed_days=False)

    def date_at(self, offset: int) -> date:
        return self.run_day - timedelta(days=offset)

    def with_offsets(self, offsets: Sequence[int]) -> "Snapshots":
        return replace(self, offsets=offsets)

    @property
    def dates(self) -> list[date]:
        """The snapshot dates, oldest first."""
        return [self.date_at(offset) for offset in self.offsets]

    @property
    def first(self) -> date:
        return self.date_at(self.offsets[0])

    @property
    def last(self) -> date:
        return self.date_at(self.offsets[-1])

    @property
    def trailing_lags(self) -> dict[str, tuple[int, int]]:
        """Each trailing window's minimum and maximum lag, in days before a snapshot date."""
        return {
            name: (2, 1 + spans * self.span) for name, spans in TRAILING_WINDOWS.items()
        }

    @property
    def reach(self) -> int:
        """The maximum lookback across all trailing windows, in days."""
        return max(max_lag for _, max_lag in self.trailing_lags.values())

    def contains(self, day: Column) -> Column:
        """Build a predicate that matches snapshot dates and can be pushed down to a scan."""
        in_range = day.between(self.first, self.last)
        has_gaps = (self.last - self.first).days >= len(self.offsets)
        return in_range & day.isin(self.dates) if has_gaps else in_range

    def on_dates_between(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Explode each row into one row per `snapshot_date` from `start` to `end`, inclusive.

        A null bound is treated as unbounded.
        """
        start = greatest(start, lit(self.first))
        end = least(end, lit(self.last))
        epoch_days = when(start <= end, sequence(unix_date(start), unix_date(end)))
        return (
            df.withColumn("snapshot_date", explode(epoch_days))
            .withColumn("snapshot_date", date_from_unix_date("snapshot_date"))
            .filter(self.contains(col("snapshot_date")))
        )
