"""Element codes and explicit schemas for the archive's tables. Readers never use schema inference."""

from pyspark.sql.types import StructType

# The core elements: precipitation, snowfall, snow depth, maximum and minimum temperature.
CORE_ELEMENTS = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN")

# The composite key that identifies a reading.
READING_KEY = ("station_id", "obs_date", "element")

# The fields of a daily file record, in file order.
DAILY_FIELDS = (
    StructType()
    .add("station_id", "string")
    .add("obs_date", "date")
    .add("element", "string")
    .add("obs_value", "integer")
    .add("measurement_flag", "string")
    .add("quality_flag", "string")
    .add("source_flag", "string")
    .add("observation_time", "string")
)

OBSERVATIONS = StructType(list(DAILY_FIELDS)).add("file_year", "integer")

_UPDATE_HEADER = (
    StructType()
    .add("update_id", "long")
    .add("issued_at", "timestamp_ntz")
    .add("is_delete", "boolean")
)
UPDATES = StructType([*_UPDATE_HEADER, *DAILY_FIELDS])

LINES = StructType().add("line_no", "long").add("line", "string")
DAILY_LINES = (
    StructType()
    .add("line_no", "long")
    .add("file_year", "integer")
    .add("line", "string")
)

TABLES = {
    "observations": OBSERVATIONS,
    "observation_updates": UPDATES,
    "daily_lines": DAILY_LINES,
    "station_lines": LINES,
    "inventory_lines": LINES,
    "country_lines": LINES,
    "state_lines": LINES,
}
