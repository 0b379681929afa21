"""Tests for the ML models: holdout accuracy on sample data, data leakage and edge cases."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.jobs import JOBS
from tallyhouse.ml.attribution import attribute_delays
from tallyhouse.ml.categories import suggest_categories
from tallyhouse.ml.delivery_time import predict_delivery_days, predict_lateness
from tallyhouse.ml.forecast import forecast_orders
from tallyhouse.ml.holdout import HOLDOUT_START, is_before
from tallyhouse.ml.recommendations import PRIOR_SALES, recommend_products
from tallyhouse.ml.segments import segment_buyers
from tallyhouse.ml.sentiment import score_comments
from tallyhouse.ml.topics import complaint_topics
from tallyhouse.sources.schemas import (
    APPROVED_AT,
    DELIVERED,
    ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SHIPPED_AT,
)
from tallyhouse.sources.tables import Sources
from tests.made_up import parse_ts, item, make_order
from tests.support import assert_same_rows, make_df, query, write_tables


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


def area_under_curve(labels: pd.Series, probabilities: pd.Series) -> float:
    is_positive = labels.dropna().astype(bool)
    ranks = probabilities[labels.notna()].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_late_delivery_risk_meets_auc_threshold(spark, sample):
    risks = JOBS["late_delivery_risk"](spark, sample).toPandas()
    holdout_sql = """-- uses: unique_orders
        SELECT order_id FROM unique_orders
        WHERE order_purchase_timestamp >= '2018-06-01' AND order_estimated_delivery_date IS NOT NULL"""
    assert sorted(risks.order_id) == sorted(
        order_id for (order_id,) in query(sample, holdout_sql)
    )
    assert risks.late_probability.between(0, 1).all()
    assert area_under_curve(risks.is_late, risks.late_probability) > 0.78


@pytest.mark.parametrize("predict", [predict_lateness, predict_delivery_days])
def test_post_purchase_data_does_not_leak_into_predictions(spark, awkward_dir, predict):
    sources = Sources.from_parquet(spark, awkward_dir)
    outcomes = {
        "order_status": lit("lost"),
        **dict.fromkeys([APPROVED_AT, SHIPPED_AT, DELIVERED], col(PURCHASED_AT)),
    }
    is_holdout = ~is_before(PURCHASED_AT, HOLDOUT_START)
    modified_orders_df = sources.unique(ORDERS).withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in outcomes.items()
        }
    )
    baseline, actual = (
        [
            (order_id, prediction)
            for order_id, _, prediction in predict(tables).collect()
        ]
        for tables in (sources, sources.replacing({ORDERS: modified_orders_df}))
    )
    assert baseline and all(
        np.isfinite(prediction) and prediction >= 0 for _, prediction in baseline
    )
    assert_same_rows(actual, baseline, tolerance=1e-6)


@pytest.mark.parametrize("predict", [predict_lateness, predict_delivery_days])
@pytest.mark.parametrize(
    ("start", "scored"), [(date(2018, 1, 1), 4), (date(2018, 1, 11), 2)]
)
def test_predictions_are_finite_with_zero_or_one_training_order(
    spark, five_orders_dir, predict, start, scored
):
    predictions = [
        row[-1]
        for row in predict(
            Sources.from_parquet(spark, five_orders_dir), start
        ).collect()
    ]
    assert len(predictions) == scored and np.isfinite(predictions).all()


def test_extra_item_changes_prediction_only_for_its_order(spark, awkward_dir):
    sources = Sources.from_parquet(spark, awkward_dir)
    orders = [
        make_order(order_id, "c1", "created", "2018-09-01", None, "2018-09-09")
        for order_id in ("one", "same", "two")
    ]
    items = [
        *(item(row[0], 1, "p1") for row in orders),
        item("two", 2, "p2", "s2", freight=90.0),
    ]
    new_rows = {ORDERS: orders, ITEMS: items}
    sources = sources.replacing(
        {
            t: sources.raw(t).union(make_df(spark, t.schema, rows))
            for t, rows in new_rows.items()
        }
    )
    days = {
        row.order_id: row.predicted_days
        for row in predict_delivery_days(sources).collect()
    }
    assert days["one"] == pytest.approx(days["same"]) and days["one"] != pytest.approx(
        days["two"]
    )


def test_sentiment_meets_auc_threshold(spark, sample):
    comments = JOBS["review_text_sentiment"](spark, sample).toPandas()
    assert comments.low_probability.between(0, 1).all()
    assert area_under_curve(comments.is_low, comments.low_probability) > 0.88


def test_sentiment_uses_full_text_and_ignores_case_and_whitespace(spark):
    # The review comments are synthetic.
    train = [(1, "veio quebrado"), (5, "veio perfeito")] * 10
    holdout = [
        "veio quebrado",
        " VEIO\n QUEBRADO ",
        "  ",
        "xyz",
        "xyz " * 5000 + "quebrado",
    ]
    rows = [
        (f"e{n}", "o", score, None, text, parse_ts("2018-05-31"), None)
        for n, (score, text) in enumerate(train)
    ]
    rows += [
        (f"l{n}", "o", 5, None, text, parse_ts("2018-06-01"), None)
        for n, text in enumerate(holdout)
    ]
    scored = sorted(score_comments(make_df(spark, REVIEWS.schema, rows)).collect())
    lowercase, uppercase, blank, out_of_vocab, long_text = (
        row.low_probability for row in scored
    )
    assert (
        lowercase
        == uppercase
        > long_text
        > blank
        == out_of_vocab
        == pytest.approx(0.5, abs=0.05)
    )


def test_category_imputation_beats_majority_class_baseline(spark, sample):
    products = JOBS["category_imputation"](spark, sample).toPandas()
    train, test = (products[products.role == role] for role in ("train", "test"))
    assert products.confidence.between(0, 1).all()
    assert set(products.suggested_category) <= set(train.product_category_name)
    baseline_correct = (
        test.product_category_name == train.product_category_name.mode()[0]
    ).sum()
    assert (
        test.product_category_name == test.suggested_category
    ).sum() > 4 * baseline_correct


def test_category_imputation_excludes_test_split_from_training(spark):
    rows = [("a0", "unseen", *[900] * 7), ("b9", None, *[None] * 7)]
    assert [
        row[3:]
        for row in suggest_categories(make_df(spark, PRODUCTS.schema, rows)).collect()
    ] == [(None, None)] * 2
    rows.append(("c9", "known", None, 0, *[5] * 5))
    assert [
        row[3:]
        for row in suggest_categories(make_df(spark, PRODUCTS.schema, rows)).collect()
    ] == [("known", 1)] * 3


@pytest.mark.parametrize(
    ("spends", "segments"), [([5, 5], [0, 0]), ([900, -3, 900, 0], [1, 0, 1, 0])]
)
def test_fewer_distinct_buyers_than_segments(spark, spends, segments):
    buyers_df = make_df(
        spark,
        "recency_days int, total_orders long, spend_cents long",
        [(0, 1, spend) for spend in spends],
    )
    assert [row.segment for row in segment_buyers(buyers_df).collect()] == segments


def test_forecast_captures_weekly_seasonality_without_holdout_leakage(spark):
    days = [parse_ts("2018-01-01") + timedelta(n) for n in range(84)]
    counts = [
        (2 if day.weekday() >= 5 else 6) if n < 56 else 50 for n, day in enumerate(days)
    ]
    rows = [("SP", day) for day, count in zip(days, counts) for _ in range(count)] + [
        ("new", days[-1])
    ]
    forecast_df = forecast_orders(
        make_df(spark, f"customer_state string, {PURCHASED_AT} timestamp_ntz", rows)
    )
    assert_same_rows(
        forecast_df,
        [
            ("SP", day.date(), 50, 2.0 if day.weekday() >= 5 else 6.0)
            for day in days[56:]
        ],
    )


def test_forecast_is_small_but_positive_for_long_inactive_state(spark):
    days = [parse_ts("2017-01-01") + timedelta(n) for n in range(400)]
    rows = [("SP", day) for day in days] + [("AC", days[0])]
    forecast_df = forecast_orders(
        make_df(spark, f"customer_state string, {PURCHASED_AT} timestamp_ntz", rows)
    )
    assert (
        forecast_df.where(
            "customer_state = 'AC' AND forecast_orders > 0 AND forecast_orders < 0.001"
        ).count()
        == 28
    )


def test_recommendations_with_candidate_pruning_match_brute_force(spark):
    rng = random.Random(8)
    baskets = [
        set(rng.sample(range(90), size))
        for size in [1, 2, 3, 5, 8] * 8 + [30, 57, 87, 90]
    ]
    purchases = [
        (
            customer,
            product,
            rng.choice([product % 3, product % 5, None]) if product % 7 else None,
        )
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    sales = Counter(product for _, product, _ in purchases)
    product_seller_sales = Counter(
        (product, seller) for _, product, seller in purchases if seller is not None
    )
    main_seller = dict(
        sorted(
            product_seller_sales,
            key=lambda pair: (product_seller_sales[pair], -pair[1]),
        )
    )

    def score(basket, candidate):
        seller_products = {
            product
            for product, seller in main_seller.items()
            if seller == main_seller.get(candidate)
        }
        smoothed_sales = (
            sum(sales[product] for product in seller_products) + PRIOR_SALES
        )
        return sales[candidate] * (
            1 / len(purchases)
            + len(basket & seller_products) / len(basket) / smoothed_sales
        )

    expected = [
        (customer, rank, product)
        for customer, basket in enumerate(baskets)
        for rank, product in enumerate(
            sorted(sales.keys() - basket, key=lambda p: (-score(basket, p), p))[:10], 1
        )
    ]
    result_df = recommend_products(
        make_df(
            spark, "customer_unique_id int, product_id int, seller_id int", purchases
        )
    )
    assert_same_rows(result_df, expected)


def test_delay_attribution_matches_reference_ridge_with_high_state_cardinality(spark):
    rng = random.Random(3)
    rows = [
        (f"o{n}", f"s{rng.randrange(20)}", f"z{n % 400}", n % 400 / 20 + rng.random())
        for n in range(4000)
    ]
    fact_df = make_df(
        spark,
        "order_id string, seller_id string, customer_state string, delivery_days double",
        rows,
    )
    expected = fit_reference_ridge(
        pd.DataFrame(rows, columns=["order_id", "seller", "state", "days"])
    )
    assert_same_rows(
        attribute_delays(fact_df, tolerance=1e-7), expected, tolerance=1e-7
    )


def fit_reference_ridge(shipments: pd.DataFrame) -> list[tuple]:
    design = pd.get_dummies(shipments[["seller", "state"]], dtype=float)
    mean = shipments.days.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (shipments.days - mean),
    )
    return [
        (
            *name.split("_", 1),
            int(indicator.sum()),
            shipments.days[indicator == 1].mean(),
            mean + effect,
        )
        for (name, indicator), effect in zip(design.items(), effects)
    ]


@pytest.mark.parametrize(("recurring", "unassigned_share"), [(6, 0.25), (0, 1.0)])
def test_complaints_without_vocabulary_terms_get_null_topic(
    spark, tmp_path, recurring, unassigned_share
):
    # The review comments are synthetic.
    comments = ["quebrado"] * recurring + ["inominável", "?!"]
    reviews = [
        ("r", f"o{n}", 1, None, comment, None, None)
        for n, comment in enumerate(comments)
    ]
    sources = Sources.from_parquet(spark, write_tables(tmp_path, {REVIEWS: reviews}))
    topics_df = complaint_topics(sources, topics=2, passes=2)
    unassigned_df = topics_df.where("topic IS NULL").select("complaints", "topic_share")
    assert_same_rows(unassigned_df, [(len(comments), unassigned_share)])
    assert_same_rows(topics_df.agg(F.sum("topic_share")), [(1.0,)])


def test_complaint_topics_separate_complaints_and_their_categories(spark, tmp_path):
    # Synthetic comments: vases arrive broken, sofas arrive late, and positive reviews use the same filler words.
    comments = {
        "vase": "o produto quebrado rachado lascado",
        "sofa": "o produto atrasou demorou sumiu",
    }
    orders = [
        (f"{product}{n}", product, 1 if n < 30 else 5)
        for product in comments
        for n in range(50)
    ]
    tables = {
        PRODUCTS: [(product, f"{product}s", *[1] * 7) for product in comments],
        ITEMS: [item(order_id, 1, product) for order_id, product, _ in orders],
        REVIEWS: [
            (
                "r",
                order_id,
                score,
                None,
                comments[product] if score == 1 else "o produto agradou",
                None,
                None,
            )
            for order_id, product, score in orders
        ],
    }
    topics = JOBS["review_complaint_topics"](
        spark, write_tables(tmp_path, tables), topics=2
    ).collect()
    assert sum(row.topic_share for row in topics) == pytest.approx(2) and {
        row.complaints for row in topics
    } == {30}
    top_words = {
        row.product_category_name: set(row.top_words.split()[:3])
        for row in topics
        if row.lift > 1.5
    }
    assert top_words == {
        "vases": {"quebrado", "rachado", "lascado"},
        "sofas": {"atrasou", "demorou", "sumiu"},
    }
