"""Data quality checks for observations: duplicates, inconsistent values, unpaired readings and outages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    element_at,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    lit,
    shiftleft,
    sort_array,
    struct,
    when,
    year,
)

from gaugebook.functions.dates import days_in_year, month_start, obs_year
from gaugebook.functions.masks import (
    day_bit,
    each_date,
    has_day,
    last_date,
    bitmask_agg,
    clear_bits,
)
from gaugebook.operators.daily_values import (
    filter_complete_readings,
    filter_valid_readings,
)
from gaugebook.operators.grouping import regroup
from gaugebook.operators.joins import lookup_join
from gaugebook.operators.sieve import split_candidate_duplicates
from gaugebook.schemas import CORE_ELEMENTS, READING_KEY, TEMPERATURE_ELEMENTS
from gaugebook.workspace import materialize_as_table_with_total


def deduplicate(observations: DataFrame) -> DataFrame:
    """Return one row per reading key, with its row count and distinct value count.

    Prefers non-null values, then unflagged rows, then the most extreme value (lowest for TMIN, otherwise highest).
    Rows with a unique key pass through without a shuffle. The observations are scanned several times.
    """
    candidate_duplicates, unique_rows = split_candidate_duplicates(
        observations, READING_KEY
    )
    unique_with_counts = unique_rows.selectExpr(
        *READING_KEY,
        "obs_value",
        "quality_flag",
        "source_flag",
        "1L AS row_count",
        "bigint(obs_value IS NOT NULL) AS distinct_values",
    )
    return _deduplicate_keyed_rows(candidate_duplicates).unionByName(unique_with_counts)


def _deduplicate_keyed_rows(keyed_rows: DataFrame) -> DataFrame:
    """Deduplicate readings that have a complete key and any number of rows.

    The sort key is bit-packed into one integer, so a single hash aggregation resolves nearly all readings. Only those
    with more than two conflicting values, or a flag that is not a single ASCII character, need a second pass.
    """
    sign = "IF(element = 'TMIN', 1L, -1L)"
    flag_shifts = {"quality_flag": 8, "source_flag": 0}
    sort_key_parts = [
        "shiftleft(bigint(obs_value IS NULL), 50)",
        "shiftleft(bigint(quality_flag IS NOT NULL), 49)",
        f"shiftleft(coalesce({sign} * obs_value, 0) + {2**31}, 16)",
        *(
            f"shiftleft(coalesce(ascii({flag}) + 1, 0), {shift})"
            for flag, shift in flag_shifts.items()
        ),
    ]
    summaries = keyed_rows.groupBy(*READING_KEY).agg(
        expr(f"min({' + '.join(sort_key_parts)}) AS best"),
        expr("count(*) AS row_count"),
        expr(
            "IF(min(obs_value) = max(obs_value), 1, count(obs_value)) AS distinct_values"
        ),
        expr(
            "count_if(octet_length(quality_flag) != 1 OR octet_length(source_flag) != 1) > 0 AS has_odd_flag"
        ),
    )
    is_unresolved = expr("distinct_values > 2 OR has_odd_flag")
    summaries, unresolved_count = materialize_as_table_with_total(
        summaries, count_if(is_unresolved)
    )
    resolved = summaries.filter(~is_unresolved).selectExpr(
        *READING_KEY,
        f"int(IF(distinct_values > 0, {sign} * (shiftright(best, 16) % {2**33} - {2**31}), NULL)) AS obs_value",
        *(
            f"chr(nullif(shiftright(best, {shift}) % 256, 0) - 1) AS {flag}"
            for flag, shift in flag_shifts.items()
        ),
        "row_count",
        "distinct_values",
    )
    if not unresolved_count:
        return resolved
    unresolved = lookup_join(
        keyed_rows,
        summaries.filter(is_unresolved).select(*READING_KEY),
        READING_KEY,
        "semi",
    )
    return resolved.union(_resolve_conflicts(unresolved))


def _resolve_conflicts(observations: DataFrame) -> DataFrame:
    """Deduplicate readings with arbitrary values and flags, aggregating per value and then per reading key."""
    min_flags = F.min(struct("quality_flag", "source_flag")).alias("flags")
    value_counts = observations.groupBy(*READING_KEY, "obs_value").agg(
        count("*").alias("rows"), min_flags
    )
    sort_key = struct(
        isnull("obs_value"),
        isnotnull("flags.quality_flag"),
        expr("IF(element = 'TMIN', 1L, -1L) * obs_value"),
        "flags",
        "obs_value",
    )
    return (
        value_counts.groupBy(*READING_KEY)
        .agg(
            F.min(sort_key).alias("best"),
            F.sum("rows").alias("row_count"),
            count("obs_value").alias("distinct_values"),
        )
        .select(
            *READING_KEY,
            "best.obs_value",
            "best.flags.*",
            "row_count",
            "distinct_values",
        )
    )


def find_unpaired_months(observations: DataFrame) -> DataFrame:
    """Return an ``unpaired`` bitmask per station and month, marking days with a TMIN row but no TMAX row.

    Null station ids and null dates form their own groups. Supports both batch and streaming DataFrames.
    """
    temperatures = observations.filter(col("element").isin(*TEMPERATURE_ELEMENTS))
    return temperatures.groupBy("station_id", month_start()).agg(
        unpaired_mask().alias("unpaired")
    )


def unpaired_mask() -> Column:
    """Aggregate a station-month into a bitmask of the days with a TMIN row but no TMAX row."""
    return clear_bits(
        *(
            bitmask_agg(day_bit(), col("element") == element)
            for element in ("TMIN", "TMAX")
        )
    )


def unpaired_days(observations: DataFrame) -> DataFrame:
    """Return station-days with a TMIN row but no TMAX row, along with all elements reported that day."""
    day_mask = col("days")
    element = col("element")
    daily_counts_sql = ", ".join(
        f"count_if(minimum_day = {day})" for day in range(1, 32)
    )
    day = coalesce(dayofmonth("obs_date"), lit(1))
    element_months = (
        observations.filter(isnotnull("element"))
        .withColumn("minimum_day", when(element == "TMIN", day))
        .groupBy("station_id", month_start(), "element")
        .agg(
            bitmask_agg(day_bit()).alias("days"),
            expr(f"IF(element = 'TMIN', array({daily_counts_sql}), NULL) AS minima"),
        )
    )
    elements = sort_array(
        F.filter("reported", lambda report: has_day(report.days)).element
    ).alias("elements")
    return (
        regroup(element_months, "station_id", "month_start")
        .agg(
            clear_bits(
                bitmask_agg(day_mask, element == "TMIN"),
                bitmask_agg(day_mask, element == "TMAX"),
            ).alias("unpaired"),
            collect_list(struct("element", "days")).alias("reported"),
            first("minima", ignorenulls=True).alias("minima"),
        )
        .transform(each_date, col("unpaired"))
        .select(
            "station_id",
            "obs_date",
            element_at("minima", day).alias("tmin_rows"),
            elements,
        )
    )


def find_inverted_days(observations: DataFrame) -> DataFrame:
    """Return station-days whose lowest TMIN exceeds their highest TMAX, including flagged readings."""
    return (
        filter_complete_readings(observations, TEMPERATURE_ELEMENTS)
        .groupBy("station_id", "obs_date")
        .agg(
            expr("min(IF(element = 'TMIN', obs_value, NULL))").alias("tmin"),
            expr("max(IF(element = 'TMAX', obs_value, NULL))").alias("tmax"),
            bool_or(isnotnull("quality_flag")).alias("any_flagged"),
        )
        .filter("tmin > tmax")
        .selectExpr(
            "station_id",
            "obs_date",
            "tmin",
            "tmax",
            "bigint(tmin) - tmax AS excess",
            "any_flagged",
        )
    )


def supplier_profile(observations: DataFrame) -> DataFrame:
    """Count flagged, incomplete and late-arriving rows per yearly file and supplier."""
    is_incomplete = expr(
        "station_id IS NULL OR obs_date IS NULL OR element IS NULL OR obs_value IS NULL"
    )
    return (
        observations.groupBy("file_year", "source_flag")
        .agg(
            count("*").alias("row_count"),
            count("quality_flag").alias("flagged_rows"),
            count_if(is_incomplete).alias("incomplete_rows"),
            count_if(year("obs_date") < col("file_year")).alias("late_rows"),
        )
        .withColumn("flagged_share", col("flagged_rows") / col("row_count"))
    )


def compute_completeness(observations: DataFrame) -> DataFrame:
    """Compute the number and fraction of days with a valid value per station, core element and year."""
    return (
        filter_valid_readings(observations, CORE_ELEMENTS)
        .groupBy("station_id", "element", month_start())
        .agg(bitmask_agg(day_bit()).alias("days"))
        .groupBy("station_id", "element", obs_year("month_start"))
        .agg(F.sum(bit_count("days")).alias("usable_days"))
        .withColumn("completeness", col("usable_days") / days_in_year("obs_year"))
    )


def find_outages(observations: DataFrame, min_days: int) -> DataFrame:
    """Return gaps of at least ``min_days`` missing days between consecutive observations of a station.

    Only each station's monthly aggregates are sorted, and only the first date of each run of observed days is checked.
    """
    day_mask = col("days")
    station_window = Window.partitionBy("station_id").orderBy("month_start")
    earlier_days_mask = day_mask.bitwiseAND(day_bit() - 1)
    previous_date = when(
        earlier_days_mask != 0, last_date("month_start", earlier_days_mask)
    ).otherwise(col("last_before_month"))
    return (
        observations.filter("station_id IS NOT NULL AND obs_date IS NOT NULL")
        .groupBy("station_id", month_start())
        .agg(bitmask_agg(day_bit()).alias("days"))
        .withColumn(
            "last_before_month",
            lag(last_date("month_start", day_mask)).over(station_window),
        )
        .transform(each_date, clear_bits(day_mask, shiftleft(day_mask, 1)))
        .select(
            "station_id",
            date_add(previous_date, 1).alias("gap_start"),
            date_sub("obs_date", 1).alias("gap_end"),
        )
        .withColumn("missing_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("missing_days") >= max(min_days, 1))
    )
