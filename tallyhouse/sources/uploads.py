"""Parse uploaded CSV files, stored as one file per row, into typed tables.

Files are parsed and cast with Spark expressions in the scan tasks. Malformed records are never dropped: invalid
values and missing fields become null, and extra fields are ignored.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    create_map,
    every,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions.csv_text import csv_fields, csv_records, typed_fields
from tallyhouse.functions.parsing import PARSED_TYPES, is_readable
from tallyhouse.operators.dedup import least_row
from tallyhouse.sources.schemas import (
    ITEMS,
    ORDERS,
    REVIEWS,
    UPLOADS,
    WAREHOUSE_SOURCES,
    Table,
)
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import write_table


def is_csv_name() -> Column:
    """Check whether ``file_name`` ends in ``.csv`` (case-sensitive)."""
    return col("file_name").endswith(".csv")


def get_first_upload_ids(
    uploads: DataFrame, known_names: DataFrame | None = None
) -> DataFrame:
    """Return the ``upload_id`` of the earliest upload for each CSV file name not in ``known_names``."""
    earliest = least_row(
        uploads.filter(is_csv_name()), ["file_name"], ["uploaded_at", "upload_id"]
    )
    return (
        earliest
        if known_names is None
        else earliest.join(known_names, "file_name", "left_anti")
    ).select("upload_id")


def deduplicate_uploads(
    uploads: DataFrame, known_names: DataFrame | None = None, folder: str | None = None
) -> DataFrame:
    """Return the uploads selected by :func:`get_first_upload_ids`.

    Selection skips the content column, which is most of the data. Few uploads are excluded, so their IDs are
    materialized in ``folder`` or a scratch folder. Spark then knows their size and can broadcast them instead of
    shuffling the content.
    """
    csv_uploads = uploads.filter(is_csv_name())
    excluded_ids = csv_uploads.select("upload_id").join(
        get_first_upload_ids(uploads, known_names), "upload_id", "left_anti"
    )
    return csv_uploads.join(write_table(excluded_ids, folder), "upload_id", "left_anti")


def filter_by_tables(df: DataFrame, tables: Iterable[Table]) -> DataFrame:
    """Filter files or records to those whose ``source_table`` is in ``tables``."""
    return df.filter(col("source_table").isin([table.name for table in tables]))


def parse_file_records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Return one row per non-header record, with its ``fields``, ``record_number`` and the file's ``records`` count.

    With ``keep_empty_files``, a file with no records produces one row with a null record.
    """
    body = F.filter(csv_records(col("content")), lambda _, index: index > 0)
    # Parse records before the explode; otherwise a downstream filter would re-parse them for every field it tests.
    parsed = transform(
        body,
        lambda record: struct(
            record.alias("record"), csv_fields(record).alias("fields")
        ),
    )
    records = (
        files.select("file_name", "source_table", parsed.alias("body"))
        .withColumn("records", size("body"))
        .select(
            "file_name",
            "source_table",
            "records",
            posexplode_outer("body").alias("index", "split"),
        )
        .selectExpr(
            "file_name",
            "source_table",
            "records",
            "index + 1 AS record_number",
            "split.*",
        )
    )
    # An inner explode would make the optimizer add an emptiness check that parses every file a second time.
    return records if keep_empty_files else records.filter(isnotnull("record"))


def stage_records(records: DataFrame, folder: str) -> DataFrame:
    """Stage records in an empty ``folder``, partitioned by table, to avoid re-parsing all files for each table."""
    records = records.select("file_name", "fields", "source_table")
    records.write.parquet(folder, mode="append", partitionBy="source_table")
    return records.sparkSession.read.schema(records.schema).parquet(folder)


def cast_records(records: DataFrame, table: Table) -> DataFrame:
    """Cast the records of ``table`` to its schema, matching fields by position and keeping ``file_name``."""
    return filter_by_tables(records, [table]).select(
        "file_name", *typed_fields("fields", table.schema)
    )


def infer_column_types(
    files: DataFrame, tables: Iterable[Table] = WAREHOUSE_SOURCES
) -> DataFrame:
    """Infer the narrowest type that fits each table column across all files and compare it with the declared type."""
    tables = list(tables)
    records = parse_file_records(filter_by_tables(files, tables), keep_empty_files=True)
    schemas = create_map(
        *[
            expr
            for table in tables
            for expr in (lit(table.name), _declared_columns(table))
        ]
    )
    value = get("fields", col("index"))
    type_checks = (
        records.select(
            "source_table",
            "fields",
            posexplode(schemas[col("source_table")]).alias("index", "column"),
        )
        .groupBy("source_table", "index", "column.column_name", "column.declared_type")
        .agg(
            count(value).alias("values"),
            *[every(is_readable(value, name)).alias(name) for name in PARSED_TYPES]
        )
    )
    candidates = [
        when((col("values") > 0) & col(name), _normalize_type_name(name))
        for name in PARSED_TYPES
    ]
    inferred_type = coalesce(*candidates, lit("string"))
    return type_checks.select(
        "source_table",
        (col("index") + 1).alias("position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        "declared_type",
        (inferred_type != col("declared_type")).alias("differs"),
    )


def _declared_columns(table: Table) -> Column:
    names = lit(table.columns).alias("column_name")
    types = lit(
        [
            _normalize_type_name(column.dataType.simpleString())
            for column in table.schema
        ]
    ).alias("declared_type")
    return arrays_zip(names, types)


def _normalize_type_name(type_name: str) -> str:
    return type_name.removesuffix("_ntz")


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated uploads in ``data_dir`` that an initial load into the lake would ingest."""
    return deduplicate_uploads(Sources.from_parquet(spark, data_dir).raw(UPLOADS))


def csv_scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records in the landed order files; invalid or day-first dates become null."""
    return cast_records(parse_file_records(read_landed_files(spark, data_dir)), ORDERS)


def csv_scan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records in the landed item files and add each item's total value; unparseable numbers become null."""
    items = cast_records(parse_file_records(read_landed_files(spark, data_dir)), ITEMS)
    return items.withColumn("total_item_value", col("price") + col("freight_value"))


def csv_scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all records in the landed review files, preserving commas, quotes and line breaks in comments."""
    return cast_records(parse_file_records(read_landed_files(spark, data_dir)), REVIEWS)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's schema and flag columns where inference would be wrong, such as zip code prefixes."""
    return infer_column_types(read_landed_files(spark, data_dir))
