"""Integer bitmasks that represent sets of days or ids.

A bitmask is a fixed-size aggregate that ignores duplicates. Grouping by month with a day mask shuffles
one row where grouping by date shuffles thirty, and reduces streaming state by the same factor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    date_add,
    dayofmonth,
    expr,
    length,
    lit,
    pmod,
    shiftright,
    when,
)

_ID_BITS = 6


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def day_bit(date: Column | str = "obs_date") -> Column:
    """Return a date's bit in its month's day mask. Day 1 and null dates map to the least significant bit."""
    return _bit(coalesce(dayofmonth(date) - 1, lit(0)))


def id_mask_index(identifier: Column | str) -> Column:
    """Return the index of the mask that holds an integer id. Each mask covers 64 consecutive ids."""
    return shiftright(identifier, _ID_BITS)


def id_bit(identifier: Column | str) -> Column:
    """Return an integer id's bit within the mask at its ``id_mask_index``."""
    return _bit(pmod(identifier, lit(1 << _ID_BITS)))


def bitmask_agg(bit: Column, condition: Column | None = None) -> Column:
    """Aggregate ``bit`` with bitwise OR over the rows matching ``condition``; 0 if none match."""
    return bit_or(bit if condition is None else when(condition, bit).otherwise(0))


def clear_bits(mask: Column, bits: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(bits))


def has_day(mask: Column, date: Column | str = "obs_date") -> Column:
    return mask.bitwiseAND(day_bit(date)) != 0


def last_date(month: Column | str, mask: Column) -> Column:
    """Return the latest date in a non-empty day mask."""
    return date_add(month, length(F.bin(mask)) - 1)


def first_date(month: Column | str, mask: Column) -> Column:
    """Return the earliest date in a non-empty day mask."""
    return last_date(month, mask.bitwiseAND(-mask))


def each_date(months: DataFrame, mask: Column) -> DataFrame:
    """Explode each ``month_start`` row into one ``obs_date`` row per day set in its mask."""
    offsets = months.filter(mask != 0).withColumn(
        "_offset", expr("explode(sequence(0, 30))")
    )
    selected_days = offsets.filter(bit_get(mask, "_offset") == 1)
    return selected_days.withColumn(
        "obs_date", date_add("month_start", "_offset")
    ).drop("_offset")
