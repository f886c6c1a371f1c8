"""Date arithmetic. Date ranges are inclusive at both ends."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    datediff,
    lit,
    month,
    trunc,
    year,
)


def month_start(date: Column | str) -> Column:
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return the number of months since January 1970, the monthly counterpart of ``unix_date``."""
    return (year(date) - 1970) * 12 + month(date) - 1


def month_from_number(epoch_month: Column | str) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return add_months(date_from_unix_date(lit(0)), epoch_month)


def count_days_inclusive(start_date: Column | str, end_date: Column | str) -> Column:
    return (datediff(end_date, start_date) + 1).cast("long")
