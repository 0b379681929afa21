"""Helpers for writing small tables and comparing results."""

import csv
import io
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.definitions import compose_sql, get_job_sql
from tallyhouse.sources.schemas import CSV_SOURCES, ORDER_UPDATES, UPLOADS, Table

ALL_TABLES = (*CSV_SOURCES, ORDER_UPDATES, UPLOADS)
Rows = Sequence[tuple]


def _to_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_file(path: Path, table: Table, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.schema, rows), path)


def write_tables(data_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write all raw tables to ``data_dir``; any missing from ``tables`` are written empty."""
    for table in ALL_TABLES:
        write_file(data_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return str(data_dir)


def to_csv_text(rows: Iterable[Sequence], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def write_csv(path: Path, table: Table, rows: Rows) -> None:
    """Write the rows as a CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(to_csv_text([table.columns, *rows]), encoding="utf-8")


def query_duckdb(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the raw tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run ``sql``, which may reference the library's SQL definitions, and return its rows."""
    return query_duckdb(data_dir, compose_sql(sql))[1]


def get_expected_rows(data_dir: str | Path, job_name: str) -> list[tuple]:
    """Return a job's expected rows by running its reference SQL."""
    return query_duckdb(data_dir, get_job_sql(job_name))[1]


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return (
        non_float_key,
        [value is None for value in row],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def assert_same_rows(
    actual: DataFrame | Rows, expected: DataFrame | Rows, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared within ``tolerance``."""
    actual_counts, expected_counts = (
        Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
        for rows in (actual, expected)
    )
    unexpected, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )

    def apply_tolerance(value):
        return (
            pytest.approx(value, rel=tolerance, abs=tolerance)
            if isinstance(value, float)
            else value
        )

    assert unexpected == [tuple(map(apply_tolerance, row)) for row in missing]


def make_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the given SQL settings, without modifying the shared session."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def list_data_files(table_dir: str | Path) -> set[Path]:
    """Return the relative paths of a table's Parquet data files. Every write generates new file names."""
    files = (path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet"))
    return {path for path in files if not path.parts[0].startswith("_")}
