"""Time range helpers for limiting a table scan to the range relevant to a set of rows."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


@dataclass(frozen=True)
class TimeSpan:
    """An inclusive range of naive timestamps from ``first`` to ``last``."""

    first: datetime
    last: datetime

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> Self | None:
        """Return the span of a timestamp column, or None if there are no rows."""
        first, last = df.agg(F.min(time_column), F.max(time_column)).first()
        return None if first is None else cls(first, last)

    @classmethod
    def of_day(cls, day: date) -> Self:
        """Return the span covering one full day."""
        return cls(datetime.combine(day, time.min), datetime.combine(day, time.max))

    def whole_days(self) -> Self:
        """Return the span expanded to the start of its first day and the end of its last."""
        return type(self)(
            self.of_day(self.first.date()).first, self.of_day(self.last.date()).last
        )

    def widened(self, margin: timedelta) -> Self:
        """Return the span extended by ``margin`` on both sides."""
        return type(self)(self.first - margin, self.last + margin)

    def holds(self, time_column: str) -> Column:
        """Build a range predicate on the raw column, so pushdown can skip Parquet row groups."""
        bounds = f"TIMESTAMP_NTZ '{self.first}' AND TIMESTAMP_NTZ '{self.last}'"
        return expr(f"{time_column} BETWEEN {bounds}")


def today() -> date:
    """Return the current date in UTC, the time zone of all stored timestamps."""
    return datetime.now(UTC).date()


def within_span_of(df: DataFrame, time_column: str) -> Column:
    """Build a predicate like :meth:`TimeSpan.holds`, computing the span of ``df`` lazily."""
    first, last = (
        df.select(agg_func(time_column)).scalar() for agg_func in (F.min, F.max)
    )
    return col(time_column).between(first, last)


def collect_distinct_dates(df: DataFrame, time_column: str) -> list[date]:
    """Collect the distinct dates of a timestamp column in ascending order."""
    dates = df.select(col(time_column).cast("date")).distinct()
    return sorted(day for (day,) in dates.collect())
