"""Synthetic test texts and helpers for small corpus tables."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.definitions import get_job_sql
from tallyhouse.llm.tables import SCHEMAS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\x0c\r\n ",
    "\n\n",
    "one",
    "ONE",
    "a a a a",
    "a b c a b c d a b",
    "Écho écho ÉCHO 😀 <#> $%&|* \x1c \x85 \x00",
    "same line here\nsame line here\r\n \n \nsame line here\n",
]


def generate_text(seed: int, num_words: int = 120, line_words: int = 30) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    lines = [
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a three-partition documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark, "doc_id long, text string", list(enumerate(texts))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(column_names, lit("theirs")))


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Sequence[tuple]
) -> str:
    """Write all corpus tables to ``output_dir``. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def run_reference_sql(job_name: str, documents: DataFrame) -> list[tuple]:
    """Run the job's reference SQL against ``documents`` in DuckDB and return the result rows."""
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        return connection.sql(get_job_sql(job_name)).fetchall()


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
