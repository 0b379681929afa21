"""Tests for change feed merges: partition rewrites, failure recovery and idempotency."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from tallyhouse.models.fact import fact_from_sources, get_fact_table
from tallyhouse.plans.incremental import (
    fact_incremental_refresh,
    load_orders,
    get_order_table,
    orders_upsert,
    refresh_fact,
    upsert_orders,
)
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    LONG,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    TIME,
    TRANSLATION,
    UPLOADS,
    schema_of,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.monthly_table import KeyedMonthlyTable, MonthlyTable
from tests.made_up import parse_ts, item, make_order, update
from tests.support import assert_same_rows, list_data_files, get_expected_rows, make_df


def test_refresh_clears_emptied_partition_and_skips_unaffected_partitions(
    spark, five_orders_dir, tmp_path
):
    sources = Sources.from_parquet(spark, five_orders_dir)
    table = get_fact_table(spark, str(tmp_path))
    table.replace(fact_from_sources(sources))
    january_files = list_data_files(tmp_path / "partition_month=2018-01")
    changes = [
        update(1, "2018-04-01", make_order("o3", "c1", "canceled", None)),
        update(2, "2018-04-01", make_order("o4", "c2", "shipped", "2018-03-02")),
    ]

    assert refresh_fact(
        table, make_df(spark, ORDER_UPDATES.schema, changes), sources
    ) == ["2018-02", "2018-03"]
    assert refresh_fact(
        table, make_df(spark, ORDER_UPDATES.schema, changes), sources
    ) == ["2018-03"]
    assert list_data_files(tmp_path / "partition_month=2018-01") == january_files
    counts_df = (
        spark.read.parquet(str(tmp_path))
        .groupBy("order_id", "partition_month", "customer_state")
        .count()
    )
    assert_same_rows(
        counts_df,
        [
            ("o1", "2018-01", "SP", 3),
            ("o2", "2018-01", "SP", 1),
            ("o4", "2018-03", "SP", 1),
        ],
    )


def test_refresh_ignores_late_arriving_stale_updates(spark, five_orders_dir):
    sources = Sources.from_parquet(spark, five_orders_dir)
    table = get_fact_table(spark)
    table.replace(fact_from_sources(sources))

    def refresh(
        update_id: int, changed_at: str, status: str, purchased_at: str | None
    ) -> list[str]:
        changes = [
            update(update_id, changed_at, make_order("o4", "c2", status, purchased_at))
        ]
        return refresh_fact(
            table, make_df(spark, ORDER_UPDATES.schema, changes), sources
        )

    assert refresh(2, "2018-02-09", "delivered", "2018-02-02") == ["2018-02"]
    assert (
        refresh(3, "2018-02-05", "shipped", "2018-02-02")
        == refresh(1, "2018-02-09", "shipped", None)
        == []
    )
    assert_same_rows(
        table.read().filter("order_id = 'o4'").select("order_status"), [("delivered",)]
    )


def test_upsert_is_idempotent_and_independent_of_batch_order(spark, awkward_dir):
    sources = Sources.from_parquet(spark, awkward_dir)
    table = get_order_table(spark)
    load_orders(table, sources)
    for remainder in (2, 0, 1, 2):
        upsert_orders(
            table, sources.raw(ORDER_UPDATES).filter(f"update_id % 3 = {remainder}")
        )
    assert_same_rows(table.read(), get_expected_rows(awkward_dir, "orders_upsert"))


@pytest.mark.parametrize("months_lost", [0, 2])
def test_interrupted_merge_keeps_table_consistent_and_can_be_retried(
    spark, awkward_dir, monkeypatch, months_lost
):
    sources = Sources.from_parquet(spark, awkward_dir)
    table = get_order_table(spark)
    load_orders(table, sources)
    replace_months = MonthlyTable.replace_months

    def fail_after_clearing_partitions(self, df, months):
        replace_months(self, df.limit(0), months[:months_lost])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "replace_months", fail_after_clearing_partitions)
        upsert_orders(table, sources.raw(ORDER_UPDATES))

    expected = get_expected_rows(awkward_dir, "orders_upsert")
    assert_same_rows(table.read(), expected)
    upsert_orders(table, sources.raw(ORDER_UPDATES))
    assert_same_rows(spark.read.parquet(table.folder).drop("partition_month"), expected)


def make_counter_table(spark, path) -> MonthlyTable:
    return MonthlyTable(spark, str(path), schema_of(time=TIME, total=LONG), "time")


def test_first_merge_interrupted_before_confirmation_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    table = make_counter_table(spark, tmp_path)
    increments_df = make_df(
        spark, table.schema, [(parse_ts("2018-01-01"), 2), (None, 3)]
    )

    def increment(change_id):
        def update_totals(existing_df):
            return (
                existing_df.union(increments_df)
                .groupBy("time")
                .agg(F.sum("total").alias("total"))
            )

        return table.merge(increments_df.select("time"), update_totals, change_id)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "_confirm", Mock(side_effect=InterruptedError))
        increment("first")
    assert (
        increment("first")
        == increment("first")
        == increment("second")
        == ["2018-01", "undated"]
    )
    assert_same_rows(table.read(), [(parse_ts("2018-01-01"), 4), (None, 6)])


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    table = make_counter_table(spark, tmp_path)
    rows = [(parse_ts("2018-01-01"), 1)] * 3 + [(parse_ts("2018-02-01"), 2)]
    for row in rows:
        table.append(make_df(spark, table.schema, [row]))
    february_files = list_data_files(tmp_path / "partition_month=2018-02")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            MonthlyTable, "replace_months", Mock(side_effect=InterruptedError)
        )
        table.compact(small_files=2)
    table.append(make_df(spark, table.schema, rows[:1]))

    assert table.compact(small_files=1) == ["2018-01"]
    assert len(list_data_files(tmp_path / "partition_month=2018-01")) == 1
    assert list_data_files(tmp_path / "partition_month=2018-02") == february_files
    assert_same_rows(table.read(), rows + rows[:1])


def test_keyed_table_prunes_buckets_on_merge_and_rejects_bucket_count_mismatch(
    spark, tmp_path, monkeypatch
):
    def make_keyed_table(num_buckets: int) -> KeyedMonthlyTable:
        return KeyedMonthlyTable(
            spark,
            str(tmp_path),
            schema_of(key=LONG, time=TIME),
            "time",
            ["key"],
            num_buckets,
        )

    table = make_keyed_table(4)
    rows = [(key, parse_ts(f"2018-0{1 + key % 3}-01")) for key in range(90)]
    table.replace(make_df(spark, table.schema, rows))
    updates_df = make_df(spark, table.schema, [(0, parse_ts("2018-05-01"))])
    monkeypatch.setattr(table, "read", Mock(wraps=table.read))

    january, may = table.merge(updates_df.select("key"), lambda _: updates_df)
    partitions_read = {
        partition for call in table.read.call_args_list for partition in call.args[0]
    }
    assert len(table.months()) == 13 and {
        partition[7:] for partition in partitions_read
    } == {january[7:], may[7:]}
    assert_same_rows(table.read(), [(0, parse_ts("2018-05-01")), *rows[1:]])
    with pytest.raises(ValueError, match="not written with 5 buckets"):
        make_keyed_table(5)
