"""Forecast daily orders per state from trend and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    to_date,
    try_divide,
    when,
)

from tallyhouse.models.entities import STATE, get_orders_with_customer_column
from tallyhouse.sources.schemas import PURCHASED_AT
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize

HALF_LIFE_DAYS = 60.0


def forecast_orders(
    orders: DataFrame, horizon: int = 28, half_life: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast the last ``horizon`` days for each state from all earlier days, returning forecast and actual counts.

    Observation weights decay exponentially, halving every ``half_life`` days.

    Small states are too noisy to estimate their own seasonality, so the trend and weekday factors are fitted to the
    total across states and the forecast is allocated by each state's recent share. ``step`` is the offset in days
    from the first forecast date, so only negative steps may be used for training.
    """
    daily_counts = materialize(
        orders.groupBy(STATE, to_date(PURCHASED_AT).alias("day")).agg(
            count("*").alias("orders")
        )
    )
    first_day, last_day = daily_counts.agg(F.min("day"), F.max("day")).first()
    forecast_start = (last_day or date.max) - timedelta(days=horizon - 1)
    history_days = max(1, (forecast_start - (first_day or forecast_start)).days)
    daily_counts = daily_counts.withColumn("step", datediff("day", lit(forecast_start)))
    train_df = daily_counts.filter("step < 0")
    weight = F.pow(lit(2.0), col("step") / half_life)

    state_shares = (
        train_df.groupBy(STATE)
        .agg(F.sum(weight * col("orders")).alias("recent"))
        .select(
            STATE,
            try_divide("recent", F.sum("recent").over(Window.partitionBy())).alias(
                "share"
            ),
        )
    )
    level, slope, weekday_factors = _fit_total(train_df, history_days, weight)
    step = col("step")
    total_forecast = greatest(level + slope * step, lit(0.0)) * get(
        lit(weekday_factors), step % 7
    )
    return (
        state_shares.withColumn("step", explode(sequence(lit(0), lit(horizon - 1))))
        .join(daily_counts, [STATE, "step"], "left")
        .select(
            STATE,
            date_add(lit(forecast_start), step).alias("forecast_date"),
            coalesce("orders", lit(0)).alias("actual_orders"),
            coalesce(col("share") * total_forecast, lit(0.0)).alias("forecast_orders"),
        )
    )


def _fit_total(
    train_df: DataFrame, history_days: int, weight: Column
) -> tuple[float, float, list[float]]:
    """Fit total orders across states; return the level at step 0, daily slope and seven factors by ``step % 7``."""
    calendar = train_df.sparkSession.range(-history_days, 0, numPartitions=1).toDF(
        "step"
    )
    totals = calendar.join(
        train_df.groupBy("step").agg(F.sum("orders").alias("orders")), "step", "left"
    ).fillna(0)

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return try_divide(
            F.sum(weight * value).over(window),
            F.sum(when(value.isNotNull(), weight)).over(window),
        )

    weekday_window = Window.partitionBy("weekday")
    global_window = Window.partitionBy()
    # Promotional spikes do not predict future demand, so cap them relative to the rolling median for that weekday.
    rolling_median = percentile("orders", 0.5).over(
        weekday_window.orderBy("step").rowsBetween(-6, 6)
    )
    deseasonalized = try_divide("usual", "factor")
    step = when(deseasonalized.isNotNull(), col("step"))
    centered_step = step - col("mean_step")
    slope = coalesce(
        try_divide(
            F.sum(weight * centered_step * col("excess")),
            F.sum(weight * centered_step**2),
        ),
        lit(0.0),
    )
    params_df = (
        totals.withColumn("weekday", pmod("step", lit(7)))
        .withColumn("usual", least("orders", 1.5 * rolling_median + 3))
        .withColumn(
            "factor",
            try_divide(
                weighted_mean(col("usual"), weekday_window),
                weighted_mean(col("usual"), global_window),
            ),
        )
        .withColumns(
            {
                "mean_step": weighted_mean(step, global_window),
                "mean_level": weighted_mean(deseasonalized, global_window),
            }
        )
        .withColumn("excess", F.round(deseasonalized - col("mean_level"), 9))
        .agg(
            coalesce(F.max("mean_level") - slope * F.max("mean_step"), lit(0.0)),
            slope,
            *[F.max(when(col("weekday") == day, col("factor"))) for day in range(7)],
        )
    )
    level, slope, *weekday_factors = params_df.first()
    return (
        level,
        slope,
        [1.0 if factor is None else factor for factor in weekday_factors],
    )


def daily_order_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 28,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Backtest the daily order forecast per state on the last ``horizon`` days (four weeks by default)."""
    return forecast_orders(
        get_orders_with_customer_column(Sources.from_parquet(spark, data_dir), STATE),
        horizon,
        half_life,
    )
