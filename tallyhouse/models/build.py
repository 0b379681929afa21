"""Build all ten warehouse models."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, lit, when
from pyspark.sql.types import StructType

from tallyhouse.models import dimensions, marts
from tallyhouse.models.enriched import CATEGORY, ENRICHED_SCHEMA, ENRICHED_TABLE, enrich
from tallyhouse.models.fact import FACT_SCHEMA, FACT_TABLE, build_monthly_fact_writer
from tallyhouse.models.staging import (
    STAGING_VIEW,
    define_staging_view,
    replace_raw_table,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.catalog import Warehouse
from tallyhouse.storage.layouts import MONTH

Model = Callable[[DataFrame], DataFrame]

DIMENSIONS: Mapping[str, Model] = {
    "dim_product": dimensions.product_dimension,
    "dim_customer": dimensions.customer_dimension,
    "dim_seller": dimensions.seller_dimension,
    "dim_date": dimensions.date_dimension,
}
MARTS: Mapping[str, Model] = {
    "agg_monthly_orders": marts.monthly_mart,
    "agg_category_performance": marts.category_mart,
    "agg_delivery_performance": marts.delivery_mart,
    "agg_payment_analysis": marts.payment_mart,
}
MART_KEYS = dict(
    zip(MARTS, ("year_month", CATEGORY, "customer_state", "payment_type"), strict=True)
)
MODEL_DEPENDENCIES = {
    STAGING_VIEW: ENRICHED_TABLE,
    FACT_TABLE: STAGING_VIEW,
    **dict.fromkeys(DIMENSIONS, STAGING_VIEW),
    **dict.fromkeys(MARTS, FACT_TABLE),
}


def derive_models(staging: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """Return all ten models by name, as lazy DataFrames derived from ``staging`` and ``fact``."""
    return {
        STAGING_VIEW: staging,
        FACT_TABLE: fact,
        **{name: model(staging) for name, model in DIMENSIONS.items()},
        **{name: model(fact) for name, model in MARTS.items()},
    }


def rebuild_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild every model from the raw table and return the stored models by name.

    The fact table is computed once and the marts read it from storage. Independent models are built concurrently.
    """
    production = warehouse.production
    staging = define_staging_view(warehouse)

    def build_tables(
        models: Mapping[str, Model], source_df: DataFrame
    ) -> dict[str, DataFrame]:
        def build_table(name: str) -> DataFrame:
            return production.replace_table(name, models[name](source_df).write)

        return dict(
            zip(models, run_concurrently(production.spark, build_table, models))
        )

    def build_fact_and_marts() -> dict[str, DataFrame]:
        fact = production.replace_table(
            FACT_TABLE, build_monthly_fact_writer(staging)
        ).drop(MONTH)
        return {FACT_TABLE: fact, **build_tables(MARTS, fact)}

    branches = [build_fact_and_marts, lambda: build_tables(DIMENSIONS, staging)]
    fact_and_mart_tables, dimension_tables = run_concurrently(
        production.spark, lambda build: build(), branches
    )
    return {STAGING_VIEW: staging, **fact_and_mart_tables, **dimension_tables}


def attach_raw_table(warehouse: Warehouse) -> DataFrame:
    """Attach and return the raw table loaded by this or an earlier session."""
    return warehouse.raw.attach(
        ENRICHED_TABLE, _with_month_field(ENRICHED_SCHEMA), [MONTH]
    )


def attach_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the models stored by this or an earlier session, keyed by name, without recomputing them."""
    production = warehouse.production
    if all(map(production.has, MODEL_DEPENDENCIES)):
        return {name: production.read(name).drop(MONTH) for name in MODEL_DEPENDENCIES}
    attach_raw_table(warehouse)
    fact = production.attach(FACT_TABLE, _with_month_field(FACT_SCHEMA), [MONTH])
    models = derive_models(define_staging_view(warehouse), fact.drop(MONTH))
    return models | {
        name: production.attach(name, models[name].schema)
        for name in (*DIMENSIONS, *MARTS)
    }


def _with_month_field(schema: StructType) -> StructType:
    return StructType(list(schema.fields)).add(MONTH, "string")


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return the row count of each table, including empty ones, with the table name in ``name_col``."""
    return union_all(
        df.select(lit(name).alias(name_col), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def build_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    raw_namespace: str | None = None,
    production_namespace: str | None = None,
) -> DataFrame:
    """Load the raw table and build the staging view and nine model tables; list each with its source and row count."""
    warehouse = Warehouse.open(spark, output, raw_namespace, production_namespace)
    replace_raw_table(warehouse, enrich(Sources.from_parquet(spark, data_dir)))
    model = col("model")
    dependency_map = create_map(
        *[lit(name) for pair in MODEL_DEPENDENCIES.items() for name in pair]
    )
    return count_table_rows(rebuild_models(warehouse), "model").select(
        model,
        dependency_map[model].alias("reads_from"),
        when(model == STAGING_VIEW, "view").otherwise("table").alias("materialization"),
        "row_count",
    )
