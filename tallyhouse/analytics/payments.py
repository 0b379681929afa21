"""Payment mix analytics. Input payments must be deduplicated so that each is counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from tallyhouse.functions.measures import total_orders
from tallyhouse.functions.money import cents_or_zero
from tallyhouse.functions.times import year_month
from tallyhouse.models.entities import get_dated_orders, get_order_lines
from tallyhouse.operators.dedup import min_struct
from tallyhouse.operators.ordered import with_quantile_scores
from tallyhouse.sources.schemas import PAYMENTS, PURCHASED_AT
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.scratch import materialize


def compute_monthly_payment_mix(payments: DataFrame) -> DataFrame:
    """Compute the amount paid and its share of the monthly total by purchase month and payment type."""
    month_total = F.sum("paid_cents").over(Window.partitionBy("year_month"))
    payment_mix = payments.groupBy(
        year_month(PURCHASED_AT).alias("year_month"), "payment_type"
    ).agg(
        count("*").alias("payments"),
        total_orders(),
        F.sum(cents_or_zero("payment_value")).alias("paid_cents"),
        avg("payment_installments").alias("avg_installments"),
    )
    share = try_divide("paid_cents", month_total).alias("value_share")
    return payment_mix.select(
        "year_month",
        "payment_type",
        "payments",
        "total_orders",
        "paid_cents",
        share,
        "avg_installments",
    )


def compute_payment_mix_by_decile(payments: DataFrame) -> DataFrame:
    """Compute order counts and shares within each order value decile, by the type of the order's largest payment."""
    largest_payment = min_struct(
        "payment_sequential",
        "payment_type",
        "payment_installments",
        among_largest="payment_value",
    )
    orders = materialize(
        payments.groupBy("order_id")
        .agg(
            F.sum(cents_or_zero("payment_value")).alias("value_cents"),
            largest_payment.alias("largest"),
        )
        .select("value_cents", "largest.payment_type", "largest.payment_installments")
    )
    payment_mix = (
        with_quantile_scores(orders, {"value_decile": col("value_cents")}, levels=10)
        .groupBy("value_decile", "payment_type")
        .agg(
            count("*").alias("total_orders"),
            avg("value_cents").alias("avg_value_cents"),
            avg("payment_installments").alias("avg_installments"),
        )
    )
    decile_orders = F.sum("total_orders").over(Window.partitionBy("value_decile"))
    share = (col("total_orders") / decile_orders).alias("order_share")
    return payment_mix.select(
        "value_decile",
        "payment_type",
        "total_orders",
        share,
        "avg_value_cents",
        "avg_installments",
    )


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly payment mix, counting each payment once rather than the order's largest payment per item."""
    sources = Sources.from_parquet(spark, data_dir)
    columns = ["payment_type", "payment_installments", "payment_value"]
    return compute_monthly_payment_mix(
        get_order_lines(sources, PAYMENTS, columns, get_dated_orders(sources))
    )


def payment_type_by_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payment mix across order value deciles."""
    return compute_payment_mix_by_decile(
        Sources.from_parquet(spark, data_dir).unique(PAYMENTS)
    )
