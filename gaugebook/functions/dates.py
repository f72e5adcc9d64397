"""Calendar helpers for observation dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofyear,
    format_string,
    isnotnull,
    lit,
    make_date,
    trunc,
    when,
)

DAYS_PER_YEAR = 365.25


def obs_year(date: Column | str = "obs_date") -> Column:
    return F.year(date).alias("obs_year")


def month_start(date: Column | str = "obs_date") -> Column:
    return trunc(date, "month").alias("month_start")


def days_in_year(year: Column | str) -> Column:
    return dayofyear(make_date(year, lit(12), lit(31)))


def format_year(year: Column | str) -> Column:
    """Zero-pad a year to four digits, preserving nulls."""
    return when(isnotnull(year), format_string("%04d", year))
