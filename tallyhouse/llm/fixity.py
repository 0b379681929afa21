"""Find differences between two replicas of WARC archives by comparing Merkle trees.

Record digests are bucketed by start offset into 64 KB ranges, then hashed with a fanout of 16 up to one root per
archive. Nodes are keyed by offset, so the trees of two replicas stay aligned even if corruption breaks the record
framing. Each replica is hashed locally and only digests are shuffled. Archives with matching roots need no further
checks; for the rest, only the children of mismatched nodes are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    isnull,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.warc import read_records
from tallyhouse.operators.frames import union_all
from tallyhouse.storage.scratch import create_scratch_folder

_RANGE_BITS = 16
_FANOUT_BITS = 4
# Covers 4 GB, which exceeds the maximum size of a single Spark value.
_ROOT_LEVEL = 4
_LEAF_SCHEMA = "archive string, offset long, length long, record_id string, url string, digest string"
_NODE_SCHEMA = "archive string, node long, digest string, level int"


@dataclass(frozen=True)
class MerkleForest:
    """The Merkle trees of one replica: record digests in ``leaves``, and ``nodes`` from level 0 up to the roots."""

    leaves: DataFrame
    nodes: DataFrame

    @classmethod
    def build(cls, archives: DataFrame, folder: str | None = None) -> MerkleForest:
        """Build trees from ``name`` and ``content`` rows and write them to a new ``folder`` or a scratch folder.

        Every stored byte is hashed, including unparseable ranges. Null content is treated as an empty archive, and
        rows without a name are dropped. Rows with the same name are merged into one archive of their distinct records.
        """
        spark = archives.sparkSession
        folder = folder or create_scratch_folder(spark)
        read_records(archives, blocks=False).drop("record_type", "block").write.parquet(
            f"{folder}/leaves"
        )

        leaves = (
            spark.read.schema(_LEAF_SCHEMA)
            .parquet(f"{folder}/leaves")
            .withColumnRenamed("offset", "node")
        )
        # The number of ranges per archive is bounded, so this one shuffle is enough for all higher levels.
        levels = [_hash_parent_nodes(leaves, _RANGE_BITS).repartition("archive")]
        for _ in range(_ROOT_LEVEL):
            levels.append(_hash_parent_nodes(levels[-1], _FANOUT_BITS))
        nodes = union_all(
            df.withColumn("level", lit(level)) for level, df in enumerate(levels)
        )
        nodes.write.parquet(f"{folder}/nodes", partitionBy="level")
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MerkleForest:
        """Load trees written by :meth:`build`, such as a baseline taken when the archives were ingested."""
        leaves = spark.read.schema(_LEAF_SCHEMA).parquet(f"{folder}/leaves")
        return cls(leaves, spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/nodes"))

    def roots(self, alias: str) -> DataFrame:
        return self.nodes.filter(col("level") == _ROOT_LEVEL).select(
            "archive", col("digest").alias(alias)
        )


def audit_replica(trusted: MerkleForest, replica: MerkleForest) -> DataFrame:
    """Compare two replicas, returning one row per mismatched offset and one row for each remaining archive.

    Archive-level rows have a ``status`` of ``intact``, ``missing_archive`` or ``unexpected_archive``. Offset-level rows
    are ``damaged`` if the trusted record was overwritten, ``missing`` if it is absent, ``moved`` if the record is at
    a different offset in the other copy, or ``unexpected`` if it exists only in the replica. They also include the
    record's ``length``, ``record_id``, ``url`` and both digests. All rows include both root digests.
    """
    roots = trusted.roots("trusted_root").join(
        replica.roots("replica_root"), "archive", "full"
    )
    nodes = _union_replicas(trusted.nodes, replica.nodes)
    mismatched = roots.filter("trusted_root != replica_root").select(
        "archive", lit(0).cast("long").alias("node")
    )
    for level in reversed(range(_ROOT_LEVEL)):
        children = _filter_mismatched_subtrees(
            nodes.filter(col("level") == level),
            shiftright("node", _FANOUT_BITS),
            mismatched,
        )
        is_mismatch = (count("*") == 1) | (F.min("digest") != F.max("digest"))
        mismatched = (
            children.groupBy("archive", "node")
            .agg(is_mismatch.alias("differ"))
            .filter("differ")
        )
    record_diffs = _diff_records(
        _filter_mismatched_subtrees(
            _union_replicas(trusted.leaves, replica.leaves),
            shiftright("offset", _RANGE_BITS),
            mismatched,
        )
    )

    archive_status = (
        when(isnull("replica_root"), "missing_archive")
        .when(isnull("trusted_root"), "unexpected_archive")
        .otherwise("intact")
    )
    report = roots.join(record_diffs, "archive", "left").withColumn(
        "status", coalesce("status", archive_status)
    )
    return report.select(*record_diffs.columns, "trusted_root", "replica_root")


def _hash_parent_nodes(children: DataFrame, shift_bits: int) -> DataFrame:
    sorted_nodes = sort_array(collect_set(struct("node", "digest")))
    payload = concat_ws(
        ",",
        transform(
            sorted_nodes, lambda child: concat_ws(":", child["node"], child["digest"])
        ),
    )
    parents = children.groupBy(
        "archive", shiftright("node", shift_bits).alias("parent")
    )
    return parents.agg(sha2(payload, 256).alias("digest")).withColumnRenamed(
        "parent", "node"
    )


def _union_replicas(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    return trusted.withColumn("is_trusted", lit(True)).unionByName(
        replica.withColumn("is_trusted", lit(False))
    )


def _filter_mismatched_subtrees(
    children: DataFrame, parent_id: Column, mismatched: DataFrame
) -> DataFrame:
    parents = mismatched.select("archive", col("node").alias("parent"))
    return children.withColumn("parent", parent_id).join(
        parents, ["archive", "parent"], "left_semi"
    )


def _diff_records(leaves: DataFrame) -> DataFrame:
    digest_window = Window.partitionBy("archive", "digest")
    in_both = bool_or("is_trusted").over(digest_window) & ~bool_and("is_trusted").over(
        digest_window
    )
    record = struct("digest", "in_both", "length", "record_id", "url")
    status = (
        when(coalesce("wanted.in_both", "found.in_both"), "moved")
        .when(isnull("wanted"), "unexpected")
        .when(~col("found.in_both"), "damaged")
        .otherwise("missing")
    )
    return (
        leaves.withColumn("in_both", in_both)
        .groupBy("archive", "offset")
        .agg(
            F.min(when(col("is_trusted"), record)).alias("wanted"),
            F.min(when(~col("is_trusted"), record)).alias("found"),
            (F.min("digest") != F.max("digest")).alias("differ"),
        )
        .filter("differ OR wanted IS NULL OR found IS NULL")
        .select(
            "archive",
            status.alias("status"),
            "offset",
            *[
                coalesce("wanted", "found")[name].alias(name)
                for name in ("length", "record_id", "url")
            ],
            col("wanted.digest").alias("trusted_digest"),
            col("found.digest").alias("replica_digest"),
        )
    )
