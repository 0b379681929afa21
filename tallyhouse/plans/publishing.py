"""Publishing to the data lake's processed zone, the source for all warehouse loads."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.enriched import ENRICHED_SCHEMA, enrich
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import ZSTD, publish, read_or_empty, write_table
from tallyhouse.storage.scratch import create_scratch_folder


def write_enriched(spark: SparkSession, data_dir: str) -> str:
    """Enrich the raw tables in ``data_dir``, write the result to a new scratch folder and return its path."""
    scratch_folder = create_scratch_folder(spark)
    write_table(
        enrich(Sources.from_parquet(spark, data_dir)), scratch_folder, compression=ZSTD
    )
    return scratch_folder


def publish_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the enriched data in a scratch folder, publish it to the processed zone ``output`` and read it back.

    The zone is modified only after all new rows are written, and is left as is if there are none. A rerun overwrites it.
    """
    processed_zone = output or create_scratch_folder(spark)
    publish(spark, write_enriched(spark, data_dir), processed_zone, ENRICHED_SCHEMA)
    return read_or_empty(spark, processed_zone, ENRICHED_SCHEMA)
