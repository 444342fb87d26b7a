"""Date and timestamp arithmetic. Timestamps are converted in UTC regardless of the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    datediff,
    dayofmonth,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    year,
)

from payerlake.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The hour, in UTC, at which a daily batch takes effect.
LOAD_HOUR = 2


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of calendar years that the warehouse reports on."""

    first_year: int = 2022
    last_year: int = 2027

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"the calendar ends in {self.last_year}, before it begins in {self.first_year}"
            )

    @property
    def first_day(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def last_day(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def months(self) -> int:
        return 12 * (self.last_year - self.first_year + 1)

    def holds(self, date_col: ColumnOrName) -> Column:
        """Check whether a date is within the calendar, using a range predicate that Spark pushes down to the scan."""
        return as_column(date_col).between(self.first_day, self.last_day)

    def day_number(self, date_col: ColumnOrName) -> Column:
        """Return the number of days since the start of the calendar."""
        return datediff(date_col, lit(self.first_day))

    def month_number(self, date_col: ColumnOrName) -> Column:
        """Return the number of calendar months since the start of the calendar."""
        return month_index(date_col) - 12 * self.first_year

    def month_at(self, month_number: ColumnOrName) -> Column:
        """Return the first day of the month with the given `month_number`."""
        return add_months(lit(self.first_day), month_number)


REPORTING_CALENDAR = Calendar()


def month_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "month")


def quarter_start(date_col: ColumnOrName) -> Column:
    return trunc(date_col, "quarter")


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col) - 1


def completed_years(start_date: ColumnOrName, end_date: date | Column) -> Column:
    """Count whole years between dates, negative if reversed. A 29 February anniversary is 1 March in non-leap years."""
    start_ymd, end_ymd = (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
        for date_col in (start_date, lit(end_date))
    )
    return ((end_ymd - start_ymd) / 10_000).cast("int")


def batch_load_timestamp(batch_date: ColumnOrName) -> Column:
    """Return a batch's effective timestamp. It depends only on the batch date, so reruns write the same history."""
    return timestamp_seconds(
        unix_date(batch_date).cast("long") * SECONDS_PER_DAY
        + LOAD_HOUR * SECONDS_PER_HOUR
    )


def _floor_micros(micros: Column, interval_seconds: int) -> Column:
    return micros - pmod(micros, lit(interval_seconds * MICROS_PER_SECOND))


def _micros_to_date(micros: Column) -> Column:
    epoch_days = _floor_micros(micros, SECONDS_PER_DAY) / (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(unix_micros(timestamp), SECONDS_PER_HOUR))


def utc_date(timestamp: ColumnOrName) -> Column:
    return _micros_to_date(unix_micros(timestamp))


def last_midnight_before(timestamp: ColumnOrName) -> Column:
    """Return the latest date whose 00:00 UTC is strictly before the timestamp."""
    return _micros_to_date(unix_micros(timestamp) - 1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds between two timestamps, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
