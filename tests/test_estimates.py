"""Test approximate aggregations against exact SQL results."""

import pytest

from tallyhouse.analytics import estimates
from tests.support import query


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_dir


def assert_close_counts(estimated, exact, num_key_columns):
    estimated, exact = (
        {tuple(row[:num_key_columns]): row[num_key_columns:] for row in rows}
        for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimated[key], counts, strict=True):
            assert estimate == pytest.approx(count, rel=0.03, abs=min(count, 1)), key


def test_customer_counts(spark, data_dir):
    exact_sql = """
        SELECT ['city', 'state', NULL, 'all'][grouping(customer_state, customer_city) + 1],
               customer_state, customer_city, count(DISTINCT customer_unique_id), count(DISTINCT order_id)
        FROM raw_orders JOIN raw_customers USING (customer_id)
        WHERE order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL
        GROUP BY ROLLUP (customer_state, customer_city)"""
    assert_close_counts(
        estimates.approx_customer_counts(spark, data_dir).collect(),
        query(data_dir, exact_sql),
        3,
    )


def test_rolling_buyers(spark, data_dir):
    exact_sql = """
        WITH purchases AS (
            SELECT order_purchase_timestamp::DATE AS bought, hash(customer_unique_id) AS buyer
            FROM raw_orders JOIN raw_customers USING (customer_id)
            WHERE bought IS NOT NULL AND customer_unique_id IS NOT NULL
        ), calendar AS (
            SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS today FROM purchases
        )
        SELECT today, count(DISTINCT buyer) FILTER (bought = today), count(DISTINCT buyer) FILTER (bought > today - 30),
               count(DISTINCT buyer)
        FROM calendar JOIN purchases ON bought <= today GROUP BY today"""
    assert_close_counts(
        estimates.approx_rolling_buyers(spark, data_dir).collect(),
        query(data_dir, exact_sql),
        1,
    )


def test_hot_keys(spark, data_dir):
    exact_sql = """
        SELECT key_column, key_value, count(*) AS copies, sum(count(*)) OVER (PARTITION BY key_column) AS total
        FROM raw_order_items UNPIVOT (key_value FOR key_column IN (seller_id, product_id))
        GROUP BY key_column, key_value QUALIFY copies * 500 >= total"""
    assert sorted(estimates.approx_hot_keys(spark, data_dir).collect()) == sorted(
        query(data_dir, exact_sql)
    )
