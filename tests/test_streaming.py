"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries or interruptions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyhouse.sources.schemas import ITEMS, ORDER_UPDATES, ORDERS, REVIEWS, UPLOADS
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.streaming.file_ingest import FileIngest, stream_ingest_files
from tallyhouse.streaming.hourly_orders import HourlyOrders, stream_hourly_orders
from tallyhouse.streaming.monthly_mart import MonthlyMart, stream_monthly_mart
from tallyhouse.streaming.order_items import UniqueOrderItems, stream_dedup_order_items
from tallyhouse.streaming.order_states import OrderStates, stream_latest_order_state
from tallyhouse.streaming.review_matches import (
    ReviewMatches,
    match_reviews,
    stream_order_review_match,
)
from tallyhouse.streaming.runner import read_stream
from tallyhouse.streaming.sessions import PurchaseSessions, stream_purchase_sessions
from tallyhouse.streaming.upsert import UpsertJob
from tests.made_up import parse_ts, make_edge_case_tables, make_order
from tests.support import (
    assert_same_rows,
    list_data_files,
    get_expected_rows,
    make_df,
    write_file,
)

STREAMS = [
    (stream_hourly_orders, HourlyOrders, [ORDERS]),
    (stream_dedup_order_items, UniqueOrderItems, [ITEMS]),
    (stream_latest_order_state, OrderStates, [ORDER_UPDATES]),
    (stream_purchase_sessions, PurchaseSessions, [ORDERS]),
    (stream_order_review_match, ReviewMatches, [ORDERS, REVIEWS]),
    (stream_monthly_mart, MonthlyMart, [ORDERS]),
    (stream_ingest_files, FileIngest, [UPLOADS]),
]
UPSERTS = [
    (job.__name__, job_class, source_tables)
    for job, job_class, source_tables in STREAMS
    if issubclass(job_class, UpsertJob)
]


def write_stream_part(data_dir: Path, table, rows, part: int) -> None:
    part_size = len(rows) // 3 + 1
    write_file(
        data_dir / f"{table.name}.parquet" / f"part-{part}.parquet",
        table,
        rows[part * part_size : (part + 1) * part_size],
    )


def make_orders_df(spark, **purchase_times: str):
    return make_df(
        spark,
        ORDERS.schema,
        [
            make_order(order_id, "c1", "created", ts)
            for order_id, ts in purchase_times.items()
        ],
    )


def test_batches_apply_exactly_once_with_folder_reuse_and_interrupted_merge(
    spark, awkward_dir, monkeypatch
):
    rows = make_edge_case_tables(seed=1)[ITEMS]
    batches = [[], *(rows[part::5] for part in range(5))]
    job = UniqueOrderItems(spark)
    job.batches_per_merge = 2

    for batch_id, batch in enumerate(batches):
        expected_count = sum(map(len, batches[: batch_id + 1]))
        if batch_id == 4:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(
                    MonthlyTable, "replace_months", Mock(side_effect=InterruptedError)
                )
                job.apply(make_df(spark, ITEMS.schema, batch), batch_id)
            assert sum(row.copies for row in job.result().collect()) == expected_count
        job.apply(make_df(spark, ITEMS.schema, batch), batch_id)
        assert sum(row.copies for row in job.result().collect()) == expected_count

    job.flush()
    stored_df = spark.read.parquet(job.table.folder).drop("partition_month")
    assert_same_rows(
        stored_df, get_expected_rows(awkward_dir, "stream_dedup_order_items")
    )


def test_running_stream_picks_up_new_files(spark, awkward_dir, tmp_path):
    rows = make_edge_case_tables(seed=1)[ORDERS]
    job = HourlyOrders(spark)
    query = job.start(
        read_stream(spark, str(tmp_path / "data"), ORDERS, files_per_batch=2),
        every="1 second",
    )
    try:
        for part in range(3):
            write_stream_part(tmp_path / "arriving", ORDERS, rows, part)
        (tmp_path / "arriving").rename(tmp_path / "data")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.result(), get_expected_rows(awkward_dir, "stream_hourly_orders")
    )


def test_rows_marked_seen_before_failed_merge_are_counted_on_retry(spark, monkeypatch):
    job = HourlyOrders(spark)
    batch_df = make_orders_df(spark, a="2018-01-01 10:15", b="2018-01-01 10:45")

    def fail_merge(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job.table, "merge", fail_merge)
        job.apply(batch_df, 0)
    job.apply(batch_df, 0)
    job.apply(batch_df, 1)
    assert_same_rows(
        job.result(), [(parse_ts("2018-01-01 10:00"), parse_ts("2018-01-01 11:00"), 2)]
    )


def test_late_purchase_merges_sessions_across_months(spark, five_orders_dir, tmp_path):
    job = PurchaseSessions(
        spark, Sources.from_parquet(spark, five_orders_dir), str(tmp_path)
    )
    job.apply(
        make_orders_df(
            spark, old="2017-05-01 12:00", a="2018-01-31 23:40", c="2018-02-01 00:40"
        ),
        0,
    )
    may_files = list_data_files(tmp_path / "sessions/partition_month=2017-05")
    job.apply(make_orders_df(spark, b="2018-02-01 00:10"), 1)
    job.flush()

    may_session = ("u1", parse_ts("2017-05-01 12:00"), parse_ts("2017-05-01 12:00"), 1)
    assert_same_rows(
        job.result(),
        [
            may_session,
            ("u1", parse_ts("2018-01-31 23:40"), parse_ts("2018-02-01 00:40"), 3),
        ],
    )
    assert (
        may_files
        and list_data_files(tmp_path / "sessions/partition_month=2017-05") == may_files
    )


def test_order_version_with_earlier_timestamp_moves_order_to_earlier_month(
    spark, five_orders_dir
):
    job = MonthlyMart(spark, Sources.from_parquet(spark, five_orders_dir))
    job.apply(make_orders_df(spark, o1="2018-03-01"), 0)
    job.apply(make_orders_df(spark, o1="2018-01-01"), 1)
    assert_same_rows(
        job.result().select("year_month", "total_orders", "total_revenue"),
        [("2018-01", 1, 66.0)],
    )


def test_pending_orders_skip_static_table_reads_and_failed_mart_write_recovers(
    spark, five_orders_dir, monkeypatch
):
    job = MonthlyMart(spark, Sources.from_parquet(spark, five_orders_dir))
    job.apply(make_orders_df(spark, o1="2018-01-01"), 0)
    with monkeypatch.context() as patch:
        patch.setattr(job, "sources", None)
        job.apply(make_orders_df(spark, o2="2018-02-01"), 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(job.mart, "replace_months", Mock(side_effect=InterruptedError))
        job.flush()
    job.flush()
    assert_same_rows(
        job.mart.read().select("year_month", "total_revenue"),
        [("2018-01", 66.0), ("2018-02", 44.0)],
    )


def test_file_name_ledger_is_compacted(spark):
    job = FileIngest(spark)
    job.batches_between_compactions = 3
    for batch_id, name in enumerate("abca"):
        job.apply(
            make_df(
                spark,
                UPLOADS.schema,
                [(batch_id, f"{name}.csv", None, parse_ts("2018-01-01"), "")],
            ),
            batch_id,
        )
    assert len(list_data_files(f"{job.folder.removeprefix('file:')}/ledger")) == 1
    assert_same_rows(job.ledger().select("upload_id"), [(0,), (1,), (2,)])


def test_match_reviews_avoids_join_explosion_on_skewed_order_id(spark):
    # One purchase and one review every 40 days; a Cartesian product would yield ten billion pairs.
    timestamps_df = spark.range(200_000).selectExpr(
        "id", "TIMESTAMP_NTZ '1000-01-01' + make_dt_interval(int(id * 20)) AS time"
    )
    events_df = timestamps_df.selectExpr(
        "'o' AS order_id",
        "if(id % 2 = 0, time, NULL) AS order_purchase_timestamp",
        "if(id % 2 = 1, time, NULL) AS review_answer_timestamp",
    )
    assert_same_rows(
        match_reviews(events_df).groupBy("days_to_review").count(), [(20.0, 100_000)]
    )
