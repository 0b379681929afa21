"""A common interface to the raw tables, so models work the same on Parquet, CSV, JDBC or in-memory input."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.dedup import least_row
from tallyhouse.operators.frames import filter_not_null
from tallyhouse.operators.joins import balanced_join
from tallyhouse.sources.schemas import Table


class Sources:
    """Lazy access to the raw tables. ``read`` loads one table and is called only for the tables a job uses."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self._read = cache(read)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Create sources backed by ``<data_dir>/<table name>.parquet``, each a file or a folder."""
        return cls(
            lambda table: spark.read.schema(table.schema).parquet(
                f"{data_dir}/{table.name}.parquet"
            )
        )

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Sources:
        """Return a copy of these sources with the given tables overridden."""
        return Sources(
            lambda table: overrides[table] if table in overrides else self.raw(table)
        )

    def concerning(self, df: DataFrame, join_keys: Mapping[Table, str]) -> Sources:
        """Return a copy of these sources with each table in ``join_keys`` semi-joined to ``df`` on its join key.

        Filtering precedes deduplication, so when ``df`` is small, a large table is scanned but not shuffled.
        """
        return self.replacing(
            {
                table: balanced_join(
                    self.raw(table),
                    df.select(join_key).distinct(),
                    join_key,
                    "left_semi",
                )
                for table, join_key in join_keys.items()
            }
        )

    def raw(self, table: Table, *required_cols: str) -> DataFrame:
        """Return the raw rows, including duplicates, that are non-null in all ``required_cols``."""
        return filter_not_null(self._read(table), *required_cols)

    def unique(self, table: Table, *columns: str) -> DataFrame:
        """Deduplicate to one row per non-null key, selecting the key and ``columns`` (all columns by default).

        Keeps the first row per key, sorting ascending by the columns in file order with nulls last. Columns after
        the last requested one cannot affect the result, so they are not read.
        """
        non_key_cols = [name for name in table.columns if name not in table.key]
        columns = columns or tuple(non_key_cols)
        order_by = non_key_cols[: max(map(non_key_cols.index, columns)) + 1]
        return least_row(self.raw(table, *table.key), table.key, order_by).select(
            *table.key, *columns
        )
