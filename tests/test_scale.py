"""Tests for job scalability: query plans, data skew handling and recovery from task failure."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.jobs import JOBS
from tallyhouse.ml import recommendations
from tallyhouse.ml.recommendations import recommend_products
from tallyhouse.models.crowding import (
    find_skewed_keys,
    find_hot_order_ids,
    split_skewed_sources,
)
from tallyhouse.models.enriched import enrich
from tallyhouse.models.fact import fact_from_sources
from tallyhouse.models.marts import monthly_mart
from tallyhouse.operators.joins import balanced_join, salted_left_join
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.operators.skew import find_skewed_frames
from tallyhouse.sources.schemas import CUSTOMERS, ITEMS, ORDERS, REVIEWS
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.layouts import partition_and_cluster
from tallyhouse.storage.parquet import write_table
from tests.made_up import five_orders, item, make_order
from tests.support import assert_same_rows, make_session, write_tables

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with thresholds low enough that Spark plans thousands of rows as it would billions."""
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    return make_session(spark, conf)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the last key column of each hash-partitioned shuffle in the plan, sorted by name."""
    return sorted(re.findall(r"hashpartitioning\((?:.*, )?(\w+)#\d+, \d+\)", plan))


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition. Hashing all columns prevents column pruning."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash("*"))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(session):
    return session.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def test_monthly_mart_prunes_scans_and_shuffles_each_source_once(
    cluster, five_orders_dir, capsys
):
    plan = get_query_plan(
        monthly_mart(fact_from_sources(Sources.from_parquet(cluster, five_orders_dir))),
        capsys,
    )
    assert sorted(re.findall(r"(\w+)\.parquet\]", plan)) == [
        ITEMS.name,
        ORDERS.name,
        REVIEWS.name,
    ]
    assert "ReadSchema: struct<order_id:string,review_score:int>" in plan
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp)]" in plan
    assert get_shuffle_keys(plan) == ["order_id"] * 3 + ["order_purchase_month"]


def test_enrichment_avoids_python_udfs_and_reuses_order_id_partitioning(
    cluster, five_orders_dir, capsys
):
    plan = get_query_plan(
        enrich(Sources.from_parquet(cluster, five_orders_dir)), capsys
    )
    assert get_shuffle_keys(plan).count("order_id") == 4
    assert not re.search("Python|Broadcast|Cartesian|SinglePartition", plan)


def test_skew_detection_requires_high_row_count_and_share(spark):
    key_exprs = {
        "even": "id",
        "hundredth": "greatest(id, 2000)",
        "third": "if(id % 3 = 0, 0, id)",
        "nulls": "if(id % 3 = 0, NULL, id)",
    }
    dfs = {
        name: spark.range(200_000).selectExpr(key_expr)
        for name, key_expr in key_exprs.items()
    }
    dfs |= {"tiny": spark.range(500).selectExpr("0"), "empty": spark.range(0)}
    assert find_skewed_frames(dfs) == {"third", "nulls"}


def test_detects_skewed_sources(spark, skewed_dir, data_root):
    skewed, unskewed = (
        Sources.from_parquet(spark, str(path))
        for path in (skewed_dir, data_root / "sf0.1")
    )
    hot_key_counts = {
        key: len(values) for key, values in find_skewed_keys(skewed).items()
    }
    assert hot_key_counts == {
        "order_id": 2,
        "customer_id": 1,
        "product_id": 1,
        "seller_id": 1,
    }
    assert (
        find_hot_order_ids(skewed, ORDERS, ITEMS)
        == find_skewed_keys(skewed)["order_id"]
    )
    assert not any(find_skewed_keys(unskewed).values()) and not find_hot_order_ids(
        unskewed, ORDERS, ITEMS
    )


def test_split_skewed_sources_isolates_only_orders_with_hot_keys(spark, skewed_dir):
    sources = Sources.from_parquet(spark, skewed_dir)
    unskewed, skewed = split_skewed_sources(sources, find_skewed_keys(sources))
    assert_same_rows(
        skewed.raw(ORDERS).select("order_id").distinct(),
        [("bulk",), ("resent",), ("a",), ("b",)],
    )
    assert (
        unskewed.raw(ORDERS).count() + skewed.raw(ORDERS).count()
        == sources.raw(ORDERS).count()
    )


def test_enrichment_mitigates_skew_from_join_fanout(cluster, tmp_path):
    tables = five_orders()
    tables[ORDERS] += [
        make_order("both", "c1", f"status {n}", "2018-03-01") for n in range(300)
    ]
    tables[ITEMS] += [item("both", item_id, "p1") for item_id in range(300)]
    assert (
        largest_task_share(
            enrich(Sources.from_parquet(cluster, write_tables(tmp_path, tables)))
        )
        < 0.1
    )


def test_kpi_summary_scans_orders_once(cluster, five_orders_dir, capsys):
    assert (
        get_query_plan(JOBS["kpi_summary"](cluster, five_orders_dir), capsys).count(
            f"{ORDERS.name}.parquet]"
        )
        == 1
    )


def test_deduplicated_customers_are_not_reshuffled(cluster, five_orders_dir, capsys):
    assert (
        len(
            get_shuffle_keys(
                get_query_plan(
                    JOBS["order_on_time_by_state"](cluster, five_orders_dir), capsys
                )
            )
        )
        == 4
    )


def test_upload_content_is_not_shuffled(spark, data_root, capsys):
    session = make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "3k"})
    plan = get_query_plan(
        JOBS["csv_scan_orders"](session, str(data_root / "sf0.1")), capsys
    )
    assert "BroadcastHashJoin LeftAnti" in plan and "hashpartitioning" not in plan


def test_balanced_join_splits_hot_key_across_tasks(cluster):
    lookup_df = make_skewed_df(cluster).groupBy("key").count()
    assert largest_task_share(make_skewed_df(cluster).join(lookup_df, "key")) > 0.33
    assert (
        largest_task_share(balanced_join(make_skewed_df(cluster), lookup_df, "key"))
        < 0.1
    )


def test_salted_left_join_splits_hot_key_on_right_side(cluster):
    parents_df = cluster.range(NUM_ROWS).toDF("key")
    assert (
        largest_task_share(parents_df.join(make_skewed_df(cluster), "key", "left"))
        > 0.25
    )
    assert (
        largest_task_share(
            salted_left_join(parents_df, make_skewed_df(cluster), "key", ["payload"])
        )
        < 0.1
    )


def test_salted_left_join_mitigates_skew_from_join_fanout(cluster):
    left_df, right_df = (
        cluster.range(2000).selectExpr("greatest(id, 400) AS key", f"id AS {name}")
        for name in "ab"
    )
    assert largest_task_share(left_df.join(right_df, "key", "left")) > 0.9
    assert largest_task_share(salted_left_join(left_df, right_df, "key", ["b"])) < 0.25


@pytest.mark.parametrize("build", [enrich, fact_from_sources])
def test_hot_order_items_are_distributed_across_tasks(cluster, data_root, build):
    sources = Sources.from_parquet(cluster, str(data_root / "sf0.1"))
    hot_order_id = sources.raw(ORDERS, *ORDERS.columns).first().order_id
    is_hot = pmod(xxhash64(*ITEMS.key), 3) == 0
    items_df = sources.raw(ITEMS).withColumns(
        {
            "order_id": when(is_hot, hot_order_id).otherwise(col("order_id")),
            "order_item_id": when(is_hot, F.hash(*ITEMS.key)).otherwise(
                col("order_item_id")
            ),
        }
    )
    assert largest_task_share(build(sources.replacing({ITEMS: items_df}))) < 0.1


@pytest.mark.parametrize(
    "table", [ORDERS, ITEMS, CUSTOMERS], ids=lambda table: table.name
)
def test_duplicate_rows_are_distributed_across_tasks_without_aqe(
    spark, five_orders_dir, table
):
    session = make_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    sources = Sources.from_parquet(session, five_orders_dir)
    duplicates_df = (
        sources.raw(table)
        .limit(1)
        .withColumn("copy", explode(sequence(lit(1), lit(NUM_ROWS))))
        .drop("copy")
    )
    assert largest_task_share(enrich(sources.replacing({table: duplicates_df}))) < 0.2


def test_running_totals_distribute_hot_key_across_tasks(cluster):
    assert (
        largest_task_share(
            with_running_totals(
                make_skewed_df(cluster), ["key"], ["payload"], {"place": lit(1)}
            )
        )
        < 0.15
    )


def test_identical_rows_are_written_by_many_tasks(spark, tmp_path):
    duplicates_df = write_table(
        spark.range(8000).selectExpr("'2018-01-01' AS day", "'SP' AS state")
    )
    partition_and_cluster(duplicates_df, "day", ["state"]).parquet(f"{tmp_path}/table")
    rows_per_file_df = (
        spark.read.parquet(f"{tmp_path}/table").groupBy("_metadata.file_name").count()
    )
    assert rows_per_file_df.agg(F.sum("count"), F.max("count") < 2000).first() == (
        8000,
        True,
    )


def test_recommendations_avoid_pair_explosion_on_large_overlapping_baskets(spark):
    # Two resellers bought the same 30,000 products (450 million pairs). A third customer bought one other product.
    purchases_df = spark.range(NUM_ROWS + 1).selectExpr(
        f"if(id = {NUM_ROWS}, 2, id % 2) AS customer_unique_id",
        "id DIV 2 AS product_id",
        "id DIV 2000 AS seller_id",
    )
    assert_same_rows(
        recommend_products(purchases_df).groupBy("customer_unique_id").count(),
        [(0, 1), (1, 1), (2, 10)],
    )


def test_recommendation_parallelism_scales_without_changing_results(spark, monkeypatch):
    # One reseller bought 500 products, and 1,500 customers bought one each.
    purchases_df = spark.range(2000).selectExpr(
        "greatest(id, 499) AS customer_unique_id",
        "id % 700 AS product_id",
        "id % 7 AS seller_id",
    )
    expected = recommend_products(purchases_df).collect()
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 2000)
    actual = (
        recommend_products(purchases_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert len({row.task for row in actual}) > 20
