"""Date expressions over UTC epoch seconds. They avoid timestamps, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, year

from starsift.functions.expressions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def epoch_seconds_to_utc_date(seconds: ColumnOrName) -> Column:
    return date_from_unix_date(floor(as_column(seconds) / SECONDS_PER_DAY).cast("int"))


def rating_year(seconds: ColumnOrName = "ts") -> Column:
    """Return the UTC year. Epoch seconds are 32-bit, so there are at most 138 distinct years, plus null."""
    return year(epoch_seconds_to_utc_date(seconds))


def week_start(seconds: ColumnOrName) -> Column:
    """Return the Monday on or before the UTC date."""
    return trunc(epoch_seconds_to_utc_date(seconds), "week")
