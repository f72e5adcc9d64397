"""Parse daily files: eight comma-separated fields per line, with no header or quoting.

Files, raw line tables and streams share this parser, so malformed lines are handled consistently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, get, isnull, size, split, trim, when

from gaugebook.functions.text import parse_field
from gaugebook.schemas import DAILY_FIELDS


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines_df.filter(trim("line") != "")


def parse_daily(lines_df: DataFrame) -> DataFrame:
    """Replace the ``line`` column with the typed daily fields.

    Empty, missing or malformed fields become null and the row is kept. Extra fields are ignored.
    """
    return _with_parsed_fields(lines_df).drop("line", "parts")


def validate_daily(lines_df: DataFrame) -> DataFrame:
    """Add the typed fields and a ``reason`` column with the first failed check, or null if the line is valid."""
    reason = (
        when(size("parts") != len(DAILY_FIELDS), "field_count")
        .when(isnull("station_id"), "station_id")
        .when(isnull("obs_date"), "date")
        .when(isnull("element"), "element")
        .when(isnull("obs_value"), "value")
    )
    return _with_parsed_fields(lines_df).withColumn("reason", reason).drop("parts")


def _with_parsed_fields(lines_df: DataFrame) -> DataFrame:
    fields = {
        field.name: parse_field(_get_raw_field(index), field.dataType.typeName())
        for index, field in enumerate(DAILY_FIELDS)
    }
    # Wrap the split in a generator so it runs once per line. Otherwise every filter on a field would re-evaluate it.
    parts = explode(array(split("line", ",", len(DAILY_FIELDS) + 1)))
    return drop_blank_lines(lines_df).withColumn("parts", parts).withColumns(fields)


def _get_raw_field(index: int) -> Column:
    raw_value = get("parts", index)
    return when(raw_value != "", raw_value)
