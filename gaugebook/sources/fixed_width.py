"""Parse and format fixed-width text using declarative layouts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    rpad,
    substring,
    trim,
)

from gaugebook.functions.text import parse_field


class Field(NamedTuple):
    """A fixed-width field defined by its first and last character positions (1-based, inclusive)."""

    name: str
    first: int
    last: int
    type_name: str = "string"

    @property
    def width(self) -> int:
        return self.last - self.first + 1


Layout = Sequence[Field]

# Field positions of the station list, the element inventory and the two code lists.
STATION_LAYOUT = (
    Field("station_id", 1, 11),
    Field("latitude", 13, 20, "double"),
    Field("longitude", 22, 30, "double"),
    Field("elevation", 32, 37, "double"),
    Field("state", 39, 40),
    Field("name", 42, 71),
    Field("gsn_flag", 73, 75),
    Field("hcn_crn_flag", 77, 79),
    Field("wmo_id", 81, 85),
)
INVENTORY_LAYOUT = (
    Field("station_id", 1, 11),
    Field("latitude", 13, 20, "double"),
    Field("longitude", 22, 30, "double"),
    Field("element", 32, 35),
    Field("first_year", 37, 40, "integer"),
    Field("last_year", 42, 45, "integer"),
)
CODE_LIST_LAYOUT = (Field("code", 1, 2), Field("name", 4, 50))


def as_string_layout(layout: Layout) -> Layout:
    """Return a copy of the layout with every field typed as a string."""
    return tuple(field._replace(type_name="string") for field in layout)


def parse_fixed_width(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Replace the ``line`` column with its trimmed fields, producing one row per line.

    String fields that are blank or past the end of the line become ``''``. Malformed numbers become null.
    """
    fields = [
        parse_field(
            trim(substring("line", field.first, field.width)), field.type_name
        ).alias(field.name)
        for field in layout
    ]
    return lines_df.select(
        *(name for name in lines_df.columns if name != "line"), *fields
    )


def format_fixed_width(layout: Layout) -> Column:
    """Format the layout's columns as one line: strings left-aligned, numbers right-aligned and nulls blank."""
    parts, position = [], 1
    for field in layout:
        pad = rpad if field.type_name == "string" else lpad
        text = coalesce(col(field.name).cast("string"), lit(""))
        parts += [lit(" " * (field.first - position)), pad(text, field.width, " ")]
        position = field.last + 1
    return concat(*parts)
