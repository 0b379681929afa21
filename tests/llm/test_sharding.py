"""Tests for k-d tree sharding: shard balance, bounding boxes, ties and edge-case rows."""

import math
import zlib
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tallyhouse.llm.sharding import (
    assign_shards,
    build_shard_tree,
    row_size,
    build_shard_manifest,
    text_dimensions,
    write_shards,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df


def get_shard_sizes(sharded_df) -> list[int]:
    return [
        size
        for _, size in sorted(
            sharded_df.groupBy("shard").agg(F.sum(row_size())).collect()
        )
    ]


def test_shards_meet_target_size_and_have_disjoint_bounding_boxes(spark):
    df = spark.range(6000).selectExpr(
        "id AS doc_id", "space(id % 50) AS text", "hash(id) AS x", "sqrt(id) AS y"
    )
    tree = build_shard_tree(df, [col("x"), col("y")], target_bytes=30_000)
    sharded_df = assign_shards(df, tree)
    assert get_shard_sizes(sharded_df) == pytest.approx([195_000 / 7] * 7, abs=57)
    assert [node.axis for level in tree.levels[:2] for node in level] == [0, 1, 1]

    bounding_boxes = (
        sharded_df.groupBy("shard")
        .agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
        .collect()
    )
    assert all(
        a[2] < b[1] or b[2] < a[1] or a[4] < b[3] or b[4] < a[3]
        for a, b in combinations(bounding_boxes, 2)
    )


def test_hot_key_is_split_across_shards_but_small_groups_are_not(spark):
    text_expr = "CASE WHEN id = 1 THEN repeat('x', 100) WHEN id % 3 = 0 THEN 'hot' ELSE string(100 + id DIV 6) END AS text"
    df = spark.range(5400).selectExpr("id AS doc_id", text_expr)
    sharded_df = assign_shards(df, build_shard_tree(df, text_dimensions(), shards=8))
    sizes = get_shard_sizes(sharded_df)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, abs=108)
    split_texts_df = (
        sharded_df.groupBy("text")
        .agg(count_distinct("shard").alias("shards"))
        .filter("shards > 1")
    )
    assert_same_rows(split_texts_df.select("text"), [("hot",)])


def test_edge_case_rows_are_assigned_shards_and_written_in_slot_order(spark, tmp_path):
    input_rows = [
        (5, None, None),
        (4, "", math.nan),
        *[(3, "é😀", -1.7e308)] * 2,
        (None, "x" * 300_000, 1.7e308),
    ]
    df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string, x double", input_rows),
        "shard",
        "node",
        "row",
    )
    tree = build_shard_tree(df, [col("x")], shards=6)
    sharded_df = assign_shards(df, tree)
    assert (
        sharded_df.columns == df.columns
        and sharded_df.filter("node = 'theirs' AND shard BETWEEN 0 AND 5").count() == 5
    )

    manifest = build_shard_manifest(sharded_df).orderBy("shard", "slot").collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in input_rows]
    assert_same_rows(
        [row[:3] for row in manifest],
        [(n, len(text) + 8, zlib.crc32(text)) for n, text in encoded],
    )
    write_shards(df, tree, f"{tmp_path}/shards")
    for shard in {row.shard for row in manifest}:
        (file,) = (tmp_path / f"shards/shard={shard}").glob("*.parquet")
        written = list(enumerate(pq.ParquetFile(file).read()["doc_id"].to_pylist()))
        assert written == [
            (row.slot, row.doc_id) for row in manifest if row.shard == shard
        ]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        build_shard_tree(spark.range(1), text_dimensions(), shards=0)
