"""Time-based operators: validity periods, sessionization and gap filling for daily series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
)

from tallyhouse.functions.times import clock_seconds, hour_start


def collapse_into_periods(
    df: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col`` (null-safe) into versioned periods.

    ``df`` must be unique by ``key_col`` and ``time_col``, and neither may be null. The result has ``key_col``,
    ``version``, ``value_col``, ``valid_from`` and ``valid_to``. To avoid sending all rows of a key to one task, changes
    are detected within each hour, and the hours are then linked through one summary row per key and hour.
    """
    hour_window = Window.partitionBy(key_col, "_hour").orderBy(time_col)
    is_first = row_number().over(hour_window) == 1
    is_change = ~is_first & ~col(value_col).eqNullSafe(lag(value_col).over(hour_window))
    flagged = df.withColumn("_hour", hour_start(time_col)).withColumns(
        {"_is_first": is_first, "_is_change": is_change}
    )
    candidate_starts = flagged.filter("_is_first OR _is_change")

    hourly_summary = candidate_starts.groupBy(key_col, "_hour").agg(
        min_by(value_col, time_col).alias("first_value"),
        max_by(value_col, time_col).alias("last_value"),
        F.min(time_col).alias("first_time"),
        F.min(when(col("_is_change"), col(time_col))).alias("first_change"),
        count_if("_is_change").alias("changes"),
    )
    key_window = Window.partitionBy(key_col).orderBy("_hour")
    earlier_hours = key_window.rowsBetween(Window.unboundedPreceding, -1)
    later_hours = (
        Window.partitionBy(key_col)
        .orderBy(desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (row_number().over(key_window) > 1) & col(
        "first_value"
    ).eqNullSafe(lag("last_value").over(key_window))
    new_period_count = col("changes") + when(col("_continues"), 0).otherwise(1)
    first_period_start = when(col("_continues"), col("first_change")).otherwise(
        col("first_time")
    )
    hour_boundaries = hourly_summary.withColumn("_continues", is_continuation).select(
        key_col,
        "_hour",
        "_continues",
        coalesce(F.sum(new_period_count).over(earlier_hours), lit(0)).alias(
            "_earlier_periods"
        ),
        F.min(first_period_start).over(later_hours).alias("_next_start"),
    )

    return (
        candidate_starts.join(hour_boundaries, [key_col, "_hour"])
        .filter("_is_change OR NOT _continues")
        .select(
            key_col,
            (col("_earlier_periods") + row_number().over(hour_window))
            .cast("int")
            .alias("version"),
            value_col,
            col(time_col).alias("valid_from"),
            coalesce(lead(time_col).over(hour_window), "_next_start").alias("valid_to"),
        )
    )


def build_partial_sessions(
    events: DataFrame, key_col: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events to one row per key and time bucket, with ``session_start``, ``session_end`` and ``events``.

    Each bucket is ``gap`` long, so its events always belong to the same session. The number of partial sessions per
    key is bounded by the time range, regardless of the event count.
    """
    time_bucket = floor(clock_seconds(time_col) / int(gap.total_seconds())).alias(
        "_slot"
    )
    partial_sessions = events.groupBy(key_col, time_bucket).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        count("*").alias("events"),
    )
    return partial_sessions.drop("_slot")


def merge_sessions(sessions: DataFrame, key_col: str, gap: timedelta) -> DataFrame:
    """Merge each key's partial or complete sessions that overlap or are at most ``gap`` apart."""
    key_window = Window.partitionBy(key_col).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_is_apart", col("session_start") > max_previous_end + lit(gap)
        )
        .withColumn("_session", count_if("_is_apart").over(key_window))
        .groupBy(key_col, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )


def fill_missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing day between the first and last date. ``daily`` must have one row per day."""
    span_end = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), col(date_col)
    )
    exploded = daily.withColumn("_until", span_end).select(
        "*", explode(sequence(date_col, "_until")).alias("_day")
    )
    value_cols = [
        when(col("_day") == col(date_col), col(name)).alias(name)
        for name in daily.columns
        if name != date_col
    ]
    return exploded.select(col("_day").alias(date_col), *value_cols)
