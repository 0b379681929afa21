"""A Parquet table partitioned by month that supports updates by rewriting only the affected partitions."""

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, format_string, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.storage.layouts import MONTH, partition_by_label, month_partition
from tallyhouse.storage.parquet import require_replaceable
from tallyhouse.storage.paths import ManagedFolder, SharedPath

_SMALL_FILE_BYTES = 8 << 20


class _StagedMerge(NamedTuple):
    """Manifest of a staged merge. ``rows`` is the path to the complete replacement data for ``months``."""

    change_id: str
    months: list[str]
    rows: str


class MonthlyTable:
    """A single-writer Parquet table partitioned by the month of ``time``.

    Partition overwrites are not atomic, so :meth:`merge` first stages the new data in ``_pending``. If it is
    interrupted while copying that data into place, :meth:`read` serves the affected months from staging, and the
    next merge completes the copy before making any other change.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        time: Column | str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._label = month_partition(time)
        self._sort_by = sort_by
        self._root = SharedPath(spark, folder)

    def months(self, since: str = "") -> list[str]:
        """List the partitions in sorted order, optionally starting from the month ``since``."""
        pending_merge = self._stopped_merge()
        months = {
            *self._stored_months(),
            *(pending_merge.months if pending_merge else []),
        }
        return sorted(month for month in months if month >= since)

    def months_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. The number of months bounds the result size."""
        return sorted(row[0] for row in df.select(self._label).distinct().collect())

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``months`` without listing or opening any other partition."""
        selected_months = [
            month
            for month in self._stored_months()
            if months is None or month in months
        ]
        pending_merge = self._stopped_merge()
        if pending_merge is None:
            return self._scan(*map(self._partition, selected_months))
        staged = self._scan(pending_merge.rows)
        if months is not None:
            staged = staged.filter(self._label.isin(list(months)))
        return self._scan(
            *[
                self._partition(m)
                for m in selected_months
                if m not in pending_merge.months
            ]
        ).union(staged)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping any partitions that are absent from ``df``."""
        require_replaceable(self.spark, self.folder)
        self._overwrite(df, "static")

    def is_loaded(self) -> bool:
        """Return whether a write or merge has finished, leaving a complete table to read or merge into."""
        return (self._root / "_SUCCESS").exists() or (self._root / "_applied").exists()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files; see :meth:`compact`."""
        self.recover()
        self._writer(df).parquet(self.folder, mode="append")

    def replace_months(self, df: DataFrame, months: Sequence[str]) -> None:
        """Overwrite ``months`` with ``df``, truncating any that receive no rows. Other partitions are unchanged."""
        self._overwrite(df, "dynamic")
        for month in set(months).difference(self.months_of(df)):
            self._scan().write.parquet(self._partition(month), mode="overwrite")

    def merge(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
        since: str = "",
    ) -> list[str]:
        """Replace the rows that match ``keys`` with ``merge_fn(matched_rows)`` and return the rewritten months.

        ``keys`` contains one or more of the table's columns, and matching is null-safe. A ``change_id`` makes the
        merge idempotent; after an interruption, retry that change before any other. Months before ``since`` are
        excluded from matching. Without ``since``, the lookup scans the key columns of the whole table.
        """
        self.recover()
        if change_id and (months := self.months_changed_by(change_id)) is not None:
            return months
        if change_id and self._is_first(change_id):
            # The initial load has no existing data to protect, so skip staging. A replay overwrites the same months.
            self._overwrite(merge_fn(self._scan()), "dynamic")
            return self._confirm(change_id, self._stored_months())

        keys = keys.distinct()
        matched_months = self._months_holding(keys, since)
        merged = merge_fn(self._matching(matched_months, keys))

        staging = ManagedFolder(self.spark, f"{self.folder}/_pending", "change")
        staged_path = f"{staging}/rows"
        merged.select(*self.schema.names).write.parquet(staged_path)
        months = sorted({*matched_months, *self.months_of(self._scan(staged_path))})
        if set(months).intersection(self._stored_months()):
            self._matching(months, keys, "left_anti").write.parquet(
                staged_path, mode="append"
            )
        return self._commit(
            staging, _StagedMerge(change_id or staging.name, months, staged_path)
        )

    def preview(
        self,
        keys: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        since: str = "",
    ) -> DataFrame:
        """Return the table as it would be after :meth:`merge`, without writing anything."""
        keys = keys.distinct()
        months = self._months_holding(keys, since)
        unchanged = self.read(set(self.months()).difference(months)).union(
            self._matching(months, keys, "left_anti")
        )
        return unchanged.union(
            merge_fn(self._matching(months, keys)).select(*self.schema.names)
        )

    def months_changed_by(self, change_id: str) -> list[str] | None:
        """Return the months rewritten by ``change_id``, or ``None`` if the change is not visible to :meth:`read`."""
        if self._receipt(change_id).exists():
            return json.loads(self._receipt(change_id).read_text())
        pending_merge = self._stopped_merge()
        return (
            pending_merge.months
            if pending_merge and pending_merge.change_id == change_id
            else None
        )

    def recover(self) -> None:
        """Complete an interrupted merge, if any. Runs before every append, merge and compaction."""
        if pending_merge := self._stopped_merge():
            self._apply(pending_merge)

    def compact(self, small_files: int = 16) -> list[str]:
        """Compact and return the months with more than ``small_files`` small files. Crash-safe, like :meth:`merge`."""
        self.recover()

        def needs_compaction(month: str) -> bool:
            sizes = SharedPath(self.spark, self._partition(month)).file_sizes(
                "*.parquet"
            )
            return (
                len(sizes) > small_files and sum(sizes) < len(sizes) * _SMALL_FILE_BYTES
            )

        months = list(filter(needs_compaction, self._stored_months()))
        if not months:
            return []
        staging = ManagedFolder(self.spark, f"{self.folder}/_pending", "change")
        self.read(months).write.parquet(f"{staging}/rows")
        return self._commit(
            staging, _StagedMerge(staging.name, months, f"{staging}/rows")
        )

    def _months_holding(self, keys: DataFrame, since: str) -> list[str]:
        if not (candidate_months := self._able_to_hold(keys, self.months(since))):
            return []
        existing_keys = self.read(candidate_months).select(
            *keys.columns, self._label.alias(MONTH)
        )
        matched = null_safe_join(existing_keys, keys, keys.columns, "left_semi")
        return sorted(month for (month,) in matched.select(MONTH).distinct().collect())

    def _able_to_hold(self, keys: DataFrame, months: list[str]) -> list[str]:
        return months

    def _matching(
        self, months: Collection[str], keys: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return null_safe_join(self.read(months), keys, keys.columns, how)

    def _is_first(self, change_id: str) -> bool:
        """Mark and detect the initial load: the table is empty, or was when an earlier attempt at this change began."""
        marker = self._root / f"_first/{change_id}"
        if not marker.exists() and not self._stored_months():
            marker.create_text()
        return marker.exists()

    def _commit(self, staging: ManagedFolder, staged_merge: _StagedMerge) -> list[str]:
        (staging / "change.json").create_text(json.dumps(staged_merge._asdict()))
        self._apply(staged_merge)
        staging.remove()
        return staged_merge.months

    def _stopped_merge(self) -> _StagedMerge | None:
        for name in (self._root / "_pending").names():
            manifest = self._root / f"_pending/{name}/change.json"
            if manifest.exists():
                staged_merge = _StagedMerge(**json.loads(manifest.read_text()))
                if not self._receipt(staged_merge.change_id).exists():
                    return staged_merge
        return None

    def _apply(self, staged_merge: _StagedMerge) -> None:
        self.replace_months(self._scan(staged_merge.rows), staged_merge.months)
        self._confirm(staged_merge.change_id, staged_merge.months)

    def _confirm(self, change_id: str, months: list[str]) -> list[str]:
        self._receipt(change_id).create_text(json.dumps(months))
        return months

    def _receipt(self, change_id: str) -> SharedPath:
        return self._root / f"_applied/{change_id}"

    def _stored_months(self) -> list[str]:
        return [
            name.removeprefix(f"{MONTH}=")
            for name in self._root.names()
            if name.startswith(f"{MONTH}=")
        ]

    def _partition(self, month: str) -> str:
        return f"{self.folder}/{MONTH}={month}"

    def _scan(self, *folders: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*folders)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if folders else df.limit(0)

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        self._writer(df).option("partitionOverwriteMode", overwrite_mode).parquet(
            self.folder, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return partition_by_label(
            df.select(*self.schema.names), self._label, self._sort_by
        )


class KeyedMonthlyTable(MonthlyTable):
    """A monthly table that is also hash-bucketed by ``key``, for merge keys that do not determine the month.

    A merge scans only the buckets of its keys, and rewrites only the partitions with matched or new rows.
    Partitions are named like ``2018-01_3of8``. The bucket count of an existing table cannot be changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        time: Column | str,
        key: Sequence[str],
        buckets: int,
    ):
        super().__init__(spark, folder, schema, time, key)
        if not all(month.endswith(f"of{buckets}") for month in self.months()):
            raise ValueError(f"{folder} was not written with {buckets} buckets.")
        self._bucket = format_string(
            f"_%dof{buckets}", pmod(xxhash64(*key), lit(buckets))
        )
        self._label = concat(self._label, self._bucket)

    def _able_to_hold(self, keys: DataFrame, months: list[str]) -> list[str]:
        bucket_suffixes = tuple(
            suffix for (suffix,) in keys.select(self._bucket).distinct().collect()
        )
        return [month for month in months if month.endswith(bucket_suffixes)]
