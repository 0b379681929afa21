"""Pre-run monitoring: source freshness checks and column profiling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    inline,
    isnull,
    lag,
    lit,
    to_date,
)
from pyspark.sql.types import NumericType, StructField

from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.schemas import CSV_SOURCES, TEXT, TIME, TRANSLATION
from tallyhouse.sources.tables import Sources
from tallyhouse.sources.uploads import filter_by_tables, read_landed_files

MAX_LAG_DAYS = 30
# Sources that change too rarely to have an expected delivery interval.
STATIC_SOURCES = (TRANSLATION.name,)


def check_source_freshness(
    files: DataFrame, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Report each source's file arrival dates, longest gap between arrivals and lag behind the freshest source.

    Every source gets a row. A non-static source is stale if it has never delivered a file or lags by more than
    ``max_lag_days``. The window functions run over at most one row per source and day.
    """
    daily_arrivals = (
        filter_by_tables(files, CSV_SOURCES)
        .groupBy("source_table", to_date("uploaded_at").alias("day"))
        .agg(count("*").alias("files"))
        .withColumn(
            "gap",
            datediff(
                "day",
                lag("day").over(Window.partitionBy("source_table").orderBy("day")),
            ),
        )
    )
    expected_sources = files.sparkSession.range(1).select(
        explode(lit([table.name for table in CSV_SOURCES]))
    )
    daily_arrivals = expected_sources.toDF("source_table").join(
        daily_arrivals, "source_table", "left"
    )
    source_stats = daily_arrivals.groupBy("source_table").agg(
        sum_or_zero("files").alias("files"),
        count("day").alias("arrival_days"),
        F.min("day").alias("first_arrival"),
        F.max("day").alias("last_arrival"),
        F.max("gap").alias("longest_gap_days"),
    )
    days_behind = datediff(
        F.max("last_arrival").over(Window.partitionBy()), "last_arrival"
    )
    is_overdue = isnull("days_behind") | (col("days_behind") > max_lag_days)
    is_stale = is_overdue & ~col("source_table").isin(*STATIC_SOURCES)
    return source_stats.withColumn("days_behind", days_behind).withColumn(
        "is_stale", is_stale
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, suspect value counts and range, computed in a single scan."""
    profiles_sql = ", ".join(map(_column_profile_sql, df.schema))
    return df.selectExpr(f"array({profiles_sql}) AS profiles").select(
        inline("profiles")
    )


def _column_profile_sql(column: StructField) -> str:
    """Build the SQL aggregates that profile one column. Aggregates meant for other data types get null input."""
    quoted_name = f"`{column.name}`"
    text_sql = quoted_name if column.dataType == TEXT else "CAST(NULL AS string)"
    number_sql = f"CAST({quoted_name if isinstance(column.dataType, NumericType) else 'NULL'} AS double)"
    time_sql = quoted_name if column.dataType == TIME else "CAST(NULL AS timestamp_ntz)"
    return f"""struct(
        '{column.name}' AS column_name, count(*) AS row_count, count(*) - count({quoted_name}) AS null_rows,
        count_if({text_sql} != trim({text_sql})) AS padded_rows, max(length({text_sql})) AS longest,
        count_if({number_sql} < 0) AS negative_rows, min({number_sql}) AS lowest, max({number_sql}) AS highest,
        min({time_sql}) AS earliest, max({time_sql}) AS latest)"""


def source_freshness(
    spark: SparkSession, data_dir: str, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Flag sources that have no files or lag the newest file of any source by more than ``max_lag_days``."""
    return check_source_freshness(read_landed_files(spark, data_dir), max_lag_days)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, padded text, negative numbers and ranges in every source column to detect drift in the exports."""
    sources = Sources.from_parquet(spark, data_dir)
    return union_all(
        profile_columns(sources.raw(table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in CSV_SOURCES
    )
