"""Shard documents with a k-d tree, so that shards have similar byte sizes and each covers one metadata bounding box.

The tree is built one level at a time. Exact weighted medians are found by radix selection over histograms that each
task pre-aggregates, so building the tree never sorts or shuffles the rows and only collects per-node statistics.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    crc32,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    replace,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.expressions import prevent_inlining, null_to_empty
from tallyhouse.operators.ordered import with_running_totals
from tallyhouse.storage.parquet import write_table

ROW_OVERHEAD = 8

# A row's split key has five radix digits: two for its dimension value, two for its text hash and one for its id hash.
_DIGIT_BITS = 12
_DIGITS = 5
_STEPS = 1 << 2 * _DIGIT_BITS
_NODES_TYPE = "array<struct<first:int,shards:int,axis:int,low:double,high:double,cut:long,is_open:boolean>>"


@dataclass
class Node:
    """A k-d tree node covering ``shards`` shards starting at ``first``. Rows with a key below ``cut`` go left."""

    first: int
    shards: int
    axis: int = 0
    low: float = 0.0
    high: float = 0.0
    cut: int = 0
    is_open: bool = False

    def children(self) -> list[Node]:
        """Return the left and right children. For a single-shard node, the left child is empty."""
        return [
            Node(self.first, self.shards // 2),
            Node(self.first + self.shards // 2, self.shards - self.shards // 2),
        ]


@dataclass(frozen=True)
class ShardTree:
    """A k-d tree stored by level. The children of node i are nodes 2i and 2i + 1 of the next level."""

    dimensions: Sequence[Column]
    levels: Sequence[Sequence[Node]]

    @property
    def shards(self) -> int:
        return self.levels[0][0].shards


def text_dimensions() -> list[Column]:
    """Return dimensions derived only from the text: log byte length, log line count and bytes per character."""
    text = null_to_empty("text")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    return [
        log1p(octet_length(text)),
        log1p(newline_count),
        try_divide(octet_length(text), length(text)),
    ]


def row_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus 8 bytes of row overhead."""
    return octet_length(null_to_empty("text")).cast("long") + ROW_OVERHEAD


def build_shard_tree(
    documents: DataFrame,
    dimensions: Sequence[Column],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
) -> ShardTree:
    """Build a tree with ``shards`` leaves, or by default enough for about ``target_bytes`` of :func:`row_size` each.

    ``dimensions`` are numeric expressions; null and non-finite values are treated as 0. Each node is split on its
    widest dimension relative to the whole table, dividing its bytes in proportion to its children's leaf counts. Ties
    are broken by text hash, then id hash. Duplicate texts that match in every dimension stay in one shard, unless a
    median falls among them and their total size exceeds the largest row. Rows with the same id and text are never
    separated. Small inputs can leave some shards empty.
    """
    if target_bytes < 1 or (shards is not None and shards < 1) or not dimensions:
        raise ValueError(
            "A tree needs a dimension, and a positive number of shards or bytes."
        )
    points = write_table(_to_points(documents, dimensions))
    root_extent = _collect_extents(points, len(dimensions)).get(0)
    levels = [
        [
            Node(
                0,
                shards
                or math.ceil(
                    (root_extent["bytes"] if root_extent else 1) / target_bytes
                ),
            )
        ]
    ]
    while any(node.shards > 1 for node in levels[-1]):
        _split_nodes(points, levels[-1], root_extent, len(dimensions))
        points = _assign_child_nodes(points, levels[-1])
        levels.append([child for node in levels[-1] for child in node.children()])
    return ShardTree(dimensions, levels)


def assign_shards(documents: DataFrame, tree: ShardTree) -> DataFrame:
    """Add a ``shard`` column, replacing any existing column of that name. Requires no shuffle."""
    points = _to_points(documents, tree.dimensions, struct("*").alias("row"))
    for nodes in tree.levels[:-1]:
        points = _assign_child_nodes(points, nodes)
    return points.select(
        col("row")
        .withField("shard", _lookup_node(tree.levels[-1])["first"])
        .alias("row")
    ).select("row.*")


def build_shard_manifest(sharded_df: DataFrame) -> DataFrame:
    """List each row's ``doc_id``, ``size``, ``text_crc32`` (0 for null text), ``shard`` and ``slot``.

    ``slot`` is the row's zero-based position within its shard, ordered by id.
    """
    entries = sharded_df.select(
        "doc_id", row_size().alias("size"), _checksum().alias("text_crc32"), "shard"
    )
    numbered_df = with_running_totals(
        write_table(entries),
        ["shard"],
        ["doc_id", "text_crc32", "size"],
        {"slot": lit(1)},
    )
    return numbered_df.select(*entries.columns, (col("slot") - 1).alias("slot"))


def write_shards(documents: DataFrame, tree: ShardTree, output_dir: str) -> None:
    """Write one Parquet file per shard, sorted in slot order, under ``output_dir``, which must not exist yet."""
    partitioned_df = assign_shards(documents, tree).repartitionById(
        tree.shards, "shard"
    )
    partitioned_df.sortWithinPartitions(
        "shard", "doc_id", _checksum(), row_size()
    ).write.parquet(output_dir, partitionBy="shard")


def _checksum() -> Column:
    return crc32(null_to_empty("text").cast("binary"))


def _to_points(
    documents: DataFrame, dimensions: Sequence[Column], *passthrough_cols: Column
) -> DataFrame:
    values = [dimension.cast("double") for dimension in dimensions]
    return documents.select(
        # Halve the values so that subtracting any two cannot overflow to infinity.
        array(
            *[
                when(F.abs(value) < math.inf, value / 2).otherwise(0.0)
                for value in values
            ]
        ).alias("point"),
        row_size().alias("size"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
        xxhash64("doc_id").alias("id_hash"),
        lit(0).alias("node"),
        *passthrough_cols,
    )


def _lookup_node(nodes: Sequence[Node]) -> Column:
    """Look up each row's node. The level is passed to Spark as a single literal, regardless of its node count."""
    return get(
        from_json(lit(json.dumps([asdict(node) for node in nodes])), _NODES_TYPE),
        col("node"),
    )


def _split_key(node: Column) -> Column:
    """Build the split key. Hashes are salted with the node's shard count so the next split can break remaining ties."""
    value = greatest(node["low"], least(node["high"], get("point", node["axis"])))
    scaled_value = coalesce(
        try_divide(value - node["low"], node["high"] - node["low"]), lit(0.0)
    )
    text_digits = pmod(xxhash64("text_hash", node["shards"]), lit(_STEPS))
    id_digit = pmod(xxhash64("id_hash", node["shards"]), lit(1 << _DIGIT_BITS))
    return (
        shiftleft(
            floor(scaled_value * (_STEPS - 1)) * _STEPS + text_digits, _DIGIT_BITS
        )
        + id_digit
    )


def _with_split_key(points: DataFrame, nodes: Sequence[Node]) -> DataFrame:
    return points.withColumn("box", _lookup_node(nodes)).withColumn(
        "key", prevent_inlining(_split_key(col("box")))
    )


def _assign_child_nodes(points: DataFrame, nodes: Sequence[Node]) -> DataFrame:
    return (
        _with_split_key(points, nodes)
        .withColumn("node", expr("2 * node + int(key >= box.cut)"))
        .drop("box", "key")
    )


def _collect_extents(points: DataFrame, num_dimensions: int) -> dict[int, Row]:
    values = [col("point")[axis] for axis in range(num_dimensions)]
    extents = points.groupBy("node").agg(
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        array(*map(F.min, values)).alias("low"),
        array(*map(F.max, values)).alias("high"),
    )
    return {extent["node"]: extent for extent in extents.collect()}


def _split_nodes(
    points: DataFrame, nodes: Sequence[Node], root_extent: Row, num_dimensions: int
) -> None:
    """Set the split axis and threshold, in place, on every non-empty node with more than one shard."""
    remaining_left_bytes = {}
    for index, extent in _collect_extents(points, num_dimensions).items():
        node = nodes[index]
        ranges = zip(
            extent["low"],
            extent["high"],
            root_extent["low"],
            root_extent["high"],
            strict=True,
        )
        widths = [
            (high - low) / (root_high - root_low or 1)
            for low, high, root_low, root_high in ranges
        ]
        node.axis = widths.index(max(widths))
        node.low, node.high, node.is_open = (
            extent["low"][node.axis],
            extent["high"][node.axis],
            node.shards > 1,
        )
        remaining_left_bytes[index] = (
            extent["bytes"] * (node.shards // 2) // node.shards
        )

    for remaining_digits in reversed(range(_DIGITS)):
        if not any(node.is_open for node in nodes):
            break
        shift = remaining_digits * _DIGIT_BITS
        for bucket in _find_median_buckets(points, nodes, remaining_left_bytes, shift):
            node = nodes[bucket["node"]]
            remaining_left_bytes[bucket["node"]] -= bucket["before"]
            is_small_group = (
                remaining_digits == 1 and bucket["bytes"] <= root_extent["largest"]
            )
            node.is_open = (
                remaining_digits > 0 and bucket["rows"] > 1 and not is_small_group
            )
            goes_left = (
                not node.is_open
                and 2 * remaining_left_bytes[bucket["node"]] > bucket["bytes"]
            )
            node.cut = (bucket["prefix"] + goes_left) << shift


def _find_median_buckets(
    points: DataFrame, nodes: Sequence[Node], byte_targets: dict[int, int], shift: int
) -> list[Row]:
    """For each open node, find the next-digit bucket where cumulative bytes first exceed its ``byte_targets`` entry.

    Only keys that match the already resolved prefix of the node's ``cut`` are counted.
    """
    targets_json = json.dumps(
        [byte_targets.get(index, 0) for index in range(len(nodes))]
    )
    target = get(from_json(lit(targets_json), "array<long>"), col("node"))
    matches_prefix = shiftright("key", shift + _DIGIT_BITS) == shiftright(
        "box.cut", shift + _DIGIT_BITS
    )
    return (
        _with_split_key(points, nodes)
        .filter(col("box.is_open") & matches_prefix)
        .groupBy("node", shiftright("key", shift).alias("prefix"))
        .agg(F.sum("size").alias("bytes"), count("*").alias("rows"))
        .withColumn(
            "before",
            F.sum("bytes").over(Window.partitionBy("node").orderBy("prefix"))
            - col("bytes"),
        )
        .filter((col("before") <= target) & (target < col("before") + col("bytes")))
        .collect()
    )
