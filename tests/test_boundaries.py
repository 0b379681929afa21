"""Boundary-condition tests for analytics and audit jobs, using small inputs and hand-calculated expected values."""

from datetime import date

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
    TRANSLATION,
    UPLOADS,
)
from tests.made_up import parse_ts, five_orders, item, make_order, update
from tests.support import assert_same_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, tables: JOBS[job_name](
        spark, write_tables(tmp_path, tables)
    )


def test_freshness_flags_missing_and_overdue_one_time_feeds_but_not_static_feed(run):
    arrivals = [
        (ORDERS, "12-31"),
        (ORDERS, "12-01"),
        (ITEMS, "12-01"),
        (SELLERS, "11-30"),
        (TRANSLATION, "01-31"),
    ]
    uploads = [
        (n, f"{n}.csv", table.name, parse_ts(f"2018-{day}"), "")
        for n, (table, day) in enumerate(arrivals)
    ]
    duplicate_upload = (9, "3.csv", SELLERS.name, parse_ts("2018-12-31"), "")
    report_df = run("source_freshness", {UPLOADS: [*uploads, duplicate_upload]})
    assert_same_rows(
        report_df.filter("files > 0").select(
            "source_table", "longest_gap_days", "days_behind", "is_stale"
        ),
        [
            (ORDERS.name, 30, 0, False),
            (ITEMS.name, None, 30, False),
            (SELLERS.name, None, 31, True),
            (TRANSLATION.name, None, 334, False),
        ],
    )
    assert_same_rows(
        report_df.filter("files = 0").select("arrival_days", "is_stale"),
        [(0, True)] * 5,
    )


def test_growth_is_null_when_prior_period_is_missing_or_zero(run):
    sales = [
        ("2017-01", 10.0),
        ("2017-12", 0.004),
        ("2018-01", 10.0),
        ("2018-01", 5.0),
        ("2018-03", None),
    ]
    tables = {
        ORDERS: [
            make_order(f"o{n}", "c", "x", f"{month}-01")
            for n, (month, _) in enumerate(sales)
        ],
        ITEMS: [
            item(f"o{n}", 1, "p", price=price, freight=0.0)
            for n, (_, price) in enumerate(sales)
        ],
    }
    assert_same_rows(
        run("monthly_growth", tables),
        [
            ("2017-01", 1, 10.0, None, None, None, None, 10.0),
            ("2017-12", 1, 0.004, None, None, None, None, 10.004),
            ("2018-01", 2, 15.0, 1.0, None, 1.0, 0.5, 25.004),
            ("2018-03", 1, None, None, None, None, None, 25.004),
        ],
    )


def test_order_is_open_until_delivery_date_and_overdue_after_estimated_date(run):
    orders = [
        make_order(
            "late", "c1", None, "2018-01-01 23:59", "2018-01-04 00:01", "2018-01-02"
        ),
        make_order(
            "same day", "c1", "delivered", "2018-01-02 01:00", "2018-01-02 23:00"
        ),
        make_order("given up", "c1", "canceled", "2018-01-09"),
        make_order("unpromised", "c1", "CANCELED", "2018-01-05"),
    ]
    expected = [
        (date(2018, 1, day), "SP", 1, overdue)
        for day, overdue in [(1, 0), (2, 0), (3, 1), (5, 0)]
    ]
    assert_same_rows(
        run(
            "open_order_backlog", {ORDERS: orders, CUSTOMERS: five_orders()[CUSTOMERS]}
        ),
        expected,
    )


def test_cube_counts_distinct_orders_and_distinguishes_nulls_from_totals(run):
    assert_same_rows(
        run("revenue_cube", five_orders()).filter("rolled_up >= 5"),
        [
            (5, None, "SP", None, 3, 1, 5, 110.0),
            (5, None, None, None, 1, 0, 1, -4.0),
            (6, None, None, "alpha", 2, 1, 3, 77.0),
            (6, None, None, None, 3, 1, 3, 29.0),
            (7, None, None, None, 4, 1, 6, 106.0),
        ],
    )


def test_review_counts_only_for_strictly_later_purchases(run):
    answered_at = parse_ts("2018-01-05 12:00")
    tables = {
        ORDERS: [
            make_order("at once", "c", "x", f"{answered_at}"),
            make_order("after", "c", "x", f"{answered_at}.000001"),
        ],
        ITEMS: [
            item(order_id, line, "p")
            for order_id in ("at once", "after", "not exported")
            for line in (1, 2)
        ],
        REVIEWS: [
            (f"r{score}", "not exported", score, None, None, None, answered_at)
            for score in (0, 5, 5, None)
        ],
    }
    scores_df = run("seller_score_as_of_purchase", tables).select(
        "order_id", "prior_reviews", "prior_avg_score"
    )
    assert_same_rows(scores_df, [("at once", 0, None), ("after", 2, 2.5)])


def test_revenue_reconciles_to_the_cent(run):
    tables = five_orders()
    tables[ITEMS] += [item("o3", 1, "p1", price=0.996, freight=0.0)]
    expected = [
        ("2018-01", 15400, 4400, 11000, 7700, 3300, 11000, 0),
        ("2018-02", -300, 0, -300, 100, -400, 0, 100),
    ]
    assert_same_rows(run("revenue_reconciliation", tables), expected)


def test_payments_are_compared_in_whole_cents(run):
    paid_by_order = {"even": 0.3, "over": 0.306, "under": None, "stray": 1.0}
    tables = {
        ITEMS: [
            item(order_id, 1, "p", price=0.104, freight=0.204)
            for order_id in ("even", "even", "over", "under", "open")
        ],
        PAYMENTS: [
            (order_id, 1, "boleto", 1, amount)
            for order_id, amount in paid_by_order.items()
        ],
    }
    assert_same_rows(
        run("payment_reconciliation", tables),
        [
            ("even", 30, 30, 0, "balanced"),
            ("over", 30, 31, 1, "overpaid"),
            ("under", 30, 0, -30, "underpaid"),
            ("open", 30, None, None, "unpaid"),
            ("stray", None, 100, None, "no_items"),
        ],
    )


def test_restatement_moves_order_revenue_and_on_time_metrics_to_new_month(run):
    order_update = update(
        1,
        "2018-04-01",
        make_order("o1", "c1", "delivered", "2018-03-01", "2018-03-09", "2018-03-08"),
    )
    assert_same_rows(
        run("monthly_restatement", five_orders() | {ORDER_UPDATES: [order_update]}),
        [
            ("2018-01", 2, 1, 11000, 4400, 3, 0),
            ("2018-02", 2, 2, -400, -400, 0, 0),
            ("2018-03", 0, 1, 0, 6600, 0, 0),
        ],
    )


def test_funnel_counts_order_with_multiple_reviews_once(run):
    expected = [("2018-01", 2, 0, 0, 2, 2, 0, 1.0), ("2018-02", 2, 0, 0, 0, 0, 1, 0.0)]
    assert_same_rows(run("order_fulfilment_funnel", five_orders()), expected)


def test_column_profile_detects_padded_text_and_negative_numbers(run):
    profile_df = run(
        "source_column_profile",
        {ITEMS: [item(" o1", 1, "p", price=-0.01), item(None, 1, "p", price=0.0)]},
    )
    assert_same_rows(
        profile_df.filter(
            "row_count > 0 AND column_name IN ('order_id', 'price')"
        ).drop("table_name"),
        [
            ("order_id", 2, 1, 1, 3, 0, None, None, None, None),
            ("price", 2, 0, 0, None, 1, -0.01, 0.0, None, None),
        ],
    )
