"""Incremental refresh of the fact table and the four marts from new CSV uploads. Any source may arrive late.

All records are stored in typed raw tables, so a record that arrives before its order is available once the order does.
Each run finds the orders affected by its new records, rebuilds only their fact rows and rewrites only their months.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from tallyhouse.models.build import MARTS
from tallyhouse.models.enriched import CATEGORY
from tallyhouse.models.fact import FACT_TABLE, build_fact_for_orders, get_fact_table
from tallyhouse.models.marts import PURCHASE_MONTH, monthly_mart, get_monthly_mart_table
from tallyhouse.operators.frames import filter_not_null, union_all
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TIME,
    TRANSLATION,
    UPLOADS,
    WAREHOUSE_SOURCES,
    Table,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.sources.uploads import get_first_upload_ids, filter_by_tables
from tallyhouse.storage.parquet import write_table
from tallyhouse.storage.paths import SharedPath
from tallyhouse.storage.scratch import materialize, create_scratch_folder
from tallyhouse.streaming.file_ingest import FileIngest

CUT_OFFS = (datetime(2018, 1, 1), datetime(2018, 7, 1), None)
# Metrics that count fact rows still missing a related record, each mapped to the column checked for nulls.
_MISSING_VALUE_METRICS = {
    "no_category_rows": CATEGORY,
    "no_customer_state_rows": "customer_state",
    "no_seller_state_rows": "seller_state",
    "no_payment_rows": "payment_type",
}


def find_affected_orders(new_records: Sources, all_records: Sources) -> DataFrame:
    """Return the distinct ``order_id`` of the orders in ``all_records`` that are affected by ``new_records``."""

    def get_referencing_rows(
        table: Table, key_col: str, referenced: DataFrame
    ) -> DataFrame:
        return all_records.concerning(referenced, {table: key_col}).raw(table)

    retranslated_products = get_referencing_rows(
        PRODUCTS, "product_category_name", new_records.raw(TRANSLATION)
    )
    child_dfs = [
        *[new_records.raw(table) for table in (ITEMS, PAYMENTS, REVIEWS)],
        get_referencing_rows(
            ITEMS,
            "product_id",
            union_all([new_records.raw(PRODUCTS), retranslated_products]),
        ),
        get_referencing_rows(ITEMS, "seller_id", new_records.raw(SELLERS)),
    ]
    affected_dfs = [
        new_records.raw(ORDERS),
        get_referencing_rows(ORDERS, "customer_id", new_records.raw(CUSTOMERS)),
    ]
    affected_dfs += [filter_not_null(df, "order_id") for df in child_dfs]
    return union_all(df.select("order_id") for df in affected_dfs).distinct()


class IncrementalWarehouse:
    """The raw tables, fact table and marts stored in ``folder``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = FileIngest(spark, f"{folder}/raw")
        self.fact = get_fact_table(spark, f"{folder}/{FACT_TABLE}")
        self.monthly = get_monthly_mart_table(self.fact, f"{folder}/agg_monthly_orders")
        self._runs = SharedPath(spark, f"{folder}/runs")

    def take(self, uploads: DataFrame, cut_off: datetime | None = None) -> list[str]:
        """Ingest the unprocessed files uploaded before ``cut_off`` and return the rewritten fact table months.

        Each run writes a file manifest before changing any data. An interrupted run is first resumed from its manifest.
        """
        recorded_runs = [
            name
            for name in self._runs.names()[-2:]
            if (self._runs / name / "files/_SUCCESS").exists()
        ]
        last_run = int(recorded_runs[-1]) if recorded_runs else 0
        months = self._finish(uploads, last_run) if recorded_runs else []

        if cut_off:
            uploads = uploads.filter(
                col("uploaded_at") < lit(cut_off.isoformat()).cast(TIME)
            )
        candidate_ids = filter_by_tables(uploads, WAREHOUSE_SOURCES).select("upload_id")
        new_ids = materialize(
            candidate_ids.join(
                get_first_upload_ids(uploads, self.raw.names_before(last_run + 1)),
                "upload_id",
            )
        )
        if not new_ids.isEmpty():
            write_table(new_ids, f"{self._run(last_run + 1)}/files")
            months += self._finish(uploads, last_run + 1)
        return sorted(set(months))

    def figures(self) -> DataFrame:
        """Return the stored monthly mart's main metrics, with counts of fact rows still missing a related record."""
        null_counts = [
            count_if(isnull(column)).alias(name)
            for name, column in _MISSING_VALUE_METRICS.items()
        ]
        monthly_metrics = self.monthly.read().join(
            self.fact.read().groupBy(*PURCHASE_MONTH).agg(*null_counts),
            list(PURCHASE_MONTH),
        )
        measures = [
            "total_orders",
            "total_order_items",
            "total_revenue",
            "avg_review_score",
            "on_time_rate",
        ]
        return monthly_metrics.select("year_month", *measures, *_MISSING_VALUE_METRICS)

    def _run(self, run_number: int) -> SharedPath:
        return self._runs / f"{run_number:08d}"

    def _finish(self, uploads: DataFrame, run_number: int) -> list[str]:
        run_path = self._run(run_number)
        if (run_path / "done").exists():
            return []
        self.raw.apply(
            uploads.join(
                self.spark.read.parquet(f"{run_path}/files"), "upload_id", "left_semi"
            ),
            run_number,
        )
        all_records = Sources(self.raw.table)
        affected_ids = write_table(
            find_affected_orders(
                Sources(lambda table: self.raw.table(table, run_number)), all_records
            )
        )
        orders = write_table(
            null_safe_join(
                all_records.raw(ORDERS), affected_ids, "order_id", "left_semi"
            )
        )
        months = self.fact.merge(
            affected_ids,
            lambda _: build_fact_for_orders(orders, all_records),
            f"run-{run_number}",
        )

        def refresh_mart(name: str) -> None:
            if MARTS[name] is monthly_mart:
                self.monthly.replace_months(
                    materialize(monthly_mart(self.fact.read(months))), months
                )
            else:
                write_table(MARTS[name](self.fact.read()), f"{self.folder}/{name}")

        run_concurrently(self.spark, refresh_mart, MARTS)
        (run_path / "done").create_text()
        return months


def warehouse_incremental_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_offs: Sequence[datetime | None] = CUT_OFFS,
) -> DataFrame:
    """Load the warehouse at ``output`` up to each cut-off in turn and return its monthly metrics after each run.

    A cut-off of ``None`` ingests all files. Metrics for a dated cut-off are persisted, so a restart returns them as is.
    """
    warehouse = IncrementalWarehouse(spark, output or create_scratch_folder(spark))
    uploads = Sources.from_parquet(spark, data_dir).raw(UPLOADS)

    def get_or_build_metrics(cut_off: datetime | None) -> DataFrame:
        folder = (
            f"{warehouse.folder}/figures/{cut_off:%Y%m%dT%H%M%S.%f}"
            if cut_off
            else None
        )
        if folder and SharedPath(spark, f"{folder}/_SUCCESS").exists():
            return spark.read.parquet(folder)
        warehouse.take(uploads, cut_off)
        return write_table(warehouse.figures(), folder)

    return union_all(
        get_or_build_metrics(cut_off).select(lit(run_number).alias("run_number"), "*")
        for run_number, cut_off in enumerate(cut_offs, 1)
    )
