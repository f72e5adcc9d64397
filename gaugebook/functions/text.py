"""Strict parsers for text fields. Invalid values become null, with or without ANSI mode.

Spark's casts alone are too lenient for ingestion. They accept padding, exponents and literals such as ``NaN``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, substring, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def to_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_number(text: Column) -> Column:
    """Parse digits with an optional sign and optional fractional part as a double."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_compact_date(text: Column) -> Column:
    """Parse eight digits as a valid ``yyyyMMdd`` date."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


_CONVERTERS = {"integer": to_integer, "double": to_number, "date": to_compact_date}


def parse_field(text: Column, type_name: str) -> Column:
    """Convert a field to ``string``, ``integer``, ``double`` or ``date``."""
    return text if type_name == "string" else _CONVERTERS[type_name](text)


def country_code(station_id: Column | str = "station_id") -> Column:
    """Extract the two-character country code from the start of a station id."""
    return substring(station_id, 1, 2).alias("country_code")
