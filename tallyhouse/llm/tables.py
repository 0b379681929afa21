"""Schemas and a reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def _get_column_types(table: str) -> dict[str, str]:
    return dict(field.split() for field in SCHEMAS[table].split(", "))


def get_column_names(table: str) -> list[str]:
    return list(_get_column_types(table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the schema's columns from ``<data_dir>/<table>.parquet`` (file or directory), cast to the declared types."""
    columns = [
        col(name).cast(data_type)
        for name, data_type in _get_column_types(table).items()
    ]
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(columns)
