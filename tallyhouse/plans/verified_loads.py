"""Loads of warehouse targets from a published dataset, each verified row by row against that dataset."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tallyhouse.functions.keys import row_digest
from tallyhouse.functions.measures import sum_or_zero
from tallyhouse.models.enriched import ENRICHED_SCHEMA, ENRICHED_TABLE
from tallyhouse.models.staging import by_purchase_month
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.database_load import refresh_database_table
from tallyhouse.plans.table_loads import (
    BUCKETED_TABLE,
    CLUSTERED_TABLE,
    arranged_by_day,
    by_day_clustered,
    by_state_bucketed,
    fill_table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.jdbc import Database
from tallyhouse.storage.catalog import Namespace
from tallyhouse.storage.parquet import read_or_empty
from tallyhouse.storage.scratch import create_scratch_folder

# Table name and layout for each data lake target.
LAKE_TARGETS = {
    "date_partitioned": (ENRICHED_TABLE, by_purchase_month),
    "clustered": (CLUSTERED_TABLE, by_day_clustered),
    "bucketed": (BUCKETED_TABLE, by_state_bucketed),
}
RELATIONAL = "relational"


def load_targets(
    published_folder: str,
    namespace: Namespace,
    targets: Sequence[str] = tuple(LAKE_TARGETS),
    database: Database | None = None,
) -> DataFrame:
    """Overwrite each target with the rows in ``published_folder``, if there are any, and compare it with them.

    The ``relational`` target is a table in ``database``, in a schema named after ``namespace``. Multiple data lake
    targets share a single shuffle.
    """
    if invalid_targets := set(targets) - {
        *LAKE_TARGETS,
        *([RELATIONAL] if database else []),
    }:
        raise ValueError(
            f"Cannot load {sorted(invalid_targets)}: choose from {list(LAKE_TARGETS)}, or give a database."
        )
    published_df = read_or_empty(namespace.spark, published_folder, ENRICHED_SCHEMA)
    share_shuffle = (
        len(LAKE_TARGETS.keys() & targets) > 1 and not published_df.isEmpty()
    )
    lake_df = arranged_by_day(published_df) if share_shuffle else published_df

    def load_target(target: str) -> DataFrame:
        if target == RELATIONAL:
            table = f"{namespace.name}.{ENRICHED_TABLE}"
            refresh_database_table(
                published_df, database, table, create_scratch_folder(namespace.spark)
            )
            return database.read(namespace.spark, table, split_by="order_purchase_date")
        table, layout = LAKE_TARGETS[target]
        fill_table(namespace, table, lake_df, partial(layout, arranged=share_shuffle))
        return namespace.read_files(table, ENRICHED_SCHEMA)

    targets = list(dict.fromkeys(targets))
    return compare_rows(
        published_df,
        dict(zip(targets, run_concurrently(namespace.spark, load_target, targets))),
    )


def compare_rows(
    published_df: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each target's missing and surplus rows against ``published_df``. Duplicates count; equality is null-safe.

    All targets are compared in one shuffle, with duplicate rows reduced to counts on the map side. Each row is
    shuffled as the SHA-256 digest of all its columns.
    """
    columns = published_df.columns
    sides = [published_df, *targets.values()]
    combined = union_all(
        df.select(*columns, lit(side).alias("side")) for side, df in enumerate(sides)
    )
    digest = row_digest(combined.drop("side").schema)
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in columns)
    row_counts = (
        combined.select(
            "side",
            digest.alias("digest"),
            expr(null_count_sql).alias("nulls"),
            "total_item_value",
        )
        .groupBy("digest", "nulls", "total_item_value")
        .agg(
            array(*[count_if(col("side") == side) for side in range(len(sides))]).alias(
                "copies"
            )
        )
    )

    def summarize_target(side: int, target: str) -> Column:
        expected = col("copies")[0]
        actual = col("copies")[side]
        return struct(
            lit(target).alias("target"),
            sum_or_zero(expected).alias("rows_published"),
            sum_or_zero(actual).alias("rows_in_target"),
            sum_or_zero(greatest(expected - actual, lit(0))).alias("rows_missing"),
            sum_or_zero(greatest(actual - expected, lit(0))).alias("rows_surplus"),
            sum_or_zero(actual * col("nulls")).alias("null_cells"),
            F.sum(when(actual > 0, actual * col("total_item_value"))).alias(
                "total_item_value"
            ),
        )

    reports = array(
        *[summarize_target(side, target) for side, target in enumerate(targets, 1)]
    )
    return row_counts.agg(reports.alias("reports")).select(inline("reports"))
