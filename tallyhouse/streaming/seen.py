"""Stream deduplication across micro-batches, regardless of how late a duplicate arrives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.schemas import LONG, schema_of
from tallyhouse.storage.monthly_table import MonthlyTable
from tallyhouse.storage.scratch import materialize

_BATCHES_BETWEEN_COMPACTIONS = 32


class DedupStateStore:
    """Stores the distinct rows seen in a stream in ``folder``, partitioned by the month of ``time``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, time: Column | str
    ):
        self._columns = schema.names
        self._table = MonthlyTable(
            spark,
            folder,
            StructType(schema.fields + schema_of(batch_id=LONG).fields),
            time,
        )

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the distinct rows of ``df`` not seen in earlier batches, scanning only its months.

        A replayed batch ignores the state that it wrote itself, so it returns the same rows as its first attempt.
        """
        if batch_id % _BATCHES_BETWEEN_COMPACTIONS == 0:
            self._table.compact()
        new_rows = materialize(df.select(self._columns).distinct())
        if batch_id:
            # Spark cannot broadcast the left side of an anti join. Finding duplicates with a semi join first lets it
            # broadcast a small batch instead of shuffling the history.
            history = self._earlier(batch_id, self._table.months_of(new_rows))
            duplicates = null_safe_join(history, new_rows, self._columns, "left_semi")
            new_rows = materialize(
                null_safe_join(new_rows, duplicates, self._columns, "left_anti")
            )
        self._table.append(new_rows.withColumn("batch_id", lit(batch_id).cast(LONG)))
        return new_rows

    def before(self, batch_id: int, since: str) -> DataFrame:
        """Return the rows of earlier batches from the month ``since`` onward. May include duplicates from replays."""
        return self._earlier(batch_id, self._table.months(since))

    def _earlier(self, batch_id: int, months: list[str]) -> DataFrame:
        return (
            self._table.read(months if batch_id else [])
            .filter(col("batch_id") < batch_id)
            .select(self._columns)
        )
