"""Attribute delivery time to sellers and destination states using ridge regression with one effect for each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyhouse.models.entities import STATE
from tallyhouse.models.fact import read_fact
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.operators.joins import balanced_join
from tallyhouse.storage.parquet import write_table
from tallyhouse.storage.scratch import materialize

SELLER = "seller_id"
PENALTY = 10.0


def attribute_delays(
    fact: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-9
) -> DataFrame:
    """Return the shipment count, mean delivery days and adjusted delivery days for each seller and each state.

    Adjusted days control for the other factor. The effects minimize the squared error around the global mean plus
    ``penalty`` times the squared effects. Shipments are pre-aggregated by seller and state. Every effect converges
    to within ``tolerance`` of the optimum.
    """
    columns = ["order_id", SELLER, STATE, "delivery_days"]
    pair_stats = materialize(
        filter_not_null(fact.select(columns), *columns)
        .distinct()
        .groupBy(SELLER, STATE)
        .agg(count("*").alias("shipments"), F.sum("delivery_days").alias("days"))
    )
    global_mean, states = pair_stats.agg(
        F.sum("days") / F.sum("shipments"), count_distinct(STATE)
    ).first()
    pair_stats = pair_stats.withColumn(
        "excess", col("days") - col("shipments") * (global_mean or 0.0)
    )

    state_effects = _fit_state_effects(pair_stats, states, penalty, tolerance)
    sellers = _fit_seller_effects(pair_stats, state_effects, penalty)
    states = pair_stats.groupBy(STATE).agg(
        F.sum("shipments").alias("shipments"), F.sum("days").alias("days")
    )

    def build_report(effects: DataFrame, factor: str, key_col: str) -> DataFrame:
        return effects.select(
            lit(factor).alias("factor"),
            col(key_col).alias("factor_value"),
            "shipments",
            (col("days") / col("shipments")).alias("avg_delivery_days"),
            (col("effect") + (global_mean or 0.0)).alias("adjusted_days"),
        )

    return union_all(
        [
            build_report(sellers, "seller", SELLER),
            build_report(states.join(state_effects, STATE), "state", STATE),
        ]
    )


def _fit_seller_effects(
    pair_stats: DataFrame, state_effects: DataFrame, penalty: float
) -> DataFrame:
    """Compute the optimal ``effect`` for each seller with the state effects held fixed."""
    residual = col("excess") - col("shipments") * col("effect")
    return (
        balanced_join(pair_stats, state_effects, STATE)
        .groupBy(SELLER)
        .agg(
            (F.sum(residual) / (F.sum("shipments") + penalty)).alias("effect"),
            F.sum("shipments").alias("shipments"),
            F.sum("days").alias("days"),
        )
    )


def _fit_state_effects(
    pair_stats: DataFrame, num_states: int, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each state's ``effect`` using the preconditioned conjugate gradient method.

    Seller effects are a function of the state effects, so they are eliminated, leaving one equation per state.
    In exact arithmetic this converges in at most ``num_states`` iterations, and usually takes about ten. All vectors
    stay in DataFrames; only their aggregates are collected to the driver.
    """
    shipments, share, residual, direction = map(
        col, ("shipments", "share", "residual", "direction")
    )
    sellers = pair_stats.groupBy(SELLER).agg(
        (F.sum(shipments) + penalty).alias("weight"), F.sum("excess").alias("own")
    )
    pair_stats = materialize(
        balanced_join(pair_stats, sellers, SELLER).withColumn(
            "share", shipments / col("weight")
        )
    )
    states = pair_stats.groupBy(STATE).agg(
        (F.sum(shipments * (1 - share)) + penalty).alias("diagonal"),
        F.sum(col("excess") - share * col("own")).alias("residual"),
    )
    states = materialize(
        states.withColumns(dict.fromkeys(("effect", "direction"), lit(0.0)))
    )

    preconditioned_residual = residual / col("diagonal")
    prev_rho = 1.0
    for _ in range(2 * num_states + 10):
        residual_norm_sq, rho = states.agg(
            F.sum(residual**2), F.sum(residual * preconditioned_residual)
        ).first()
        # Every eigenvalue of the system is at least the penalty, so the residual norm bounds the error.
        if (residual_norm_sq or 0.0) <= (penalty * tolerance) ** 2:
            return states.select(STATE, "effect")
        states = states.withColumn(
            "direction", preconditioned_residual + rho / prev_rho * direction
        )
        states = _with_matvec_product(states, pair_stats, penalty)
        step_size = rho / states.agg(F.sum(direction * col("response"))).first()[0]
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * col("response"),
        }
        states = states.withColumns(updates).drop("response")
        prev_rho = rho
    raise ArithmeticError(
        f"The effects of the states did not settle within {tolerance}."
    )


def _with_matvec_product(
    states: DataFrame, pair_stats: DataFrame, penalty: float
) -> DataFrame:
    """Add ``response``, the product of the system matrix (with seller effects eliminated) and ``direction``."""
    direction = col("direction")
    pair_directions = balanced_join(pair_stats, states.select(STATE, direction), STATE)
    seller_offsets = pair_directions.groupBy(SELLER).agg(
        F.sum(col("share") * direction).alias("absorbed")
    )
    unpenalized_product = F.sum(col("shipments") * (direction - col("absorbed"))).alias(
        "left_over"
    )
    state_products = (
        balanced_join(pair_directions, seller_offsets, SELLER)
        .groupBy(STATE)
        .agg(unpenalized_product)
    )
    matvec_product = (col("left_over") + penalty * direction).alias("response")
    return write_table(
        states.join(state_products, STATE).select(*states.columns, matvec_product)
    )


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery time for each seller and each destination state, controlling for the other factor."""
    return attribute_delays(read_fact(spark, data_dir))
