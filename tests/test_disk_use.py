"""Tests for the shuffle and storage footprint of warehouse jobs. All rows are synthetic."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tallyhouse.models.enriched import ENRICHED_SCHEMA
from tallyhouse.operators.dedup import split_duplicate_candidates
from tallyhouse.plans.verified_loads import compare_rows
from tallyhouse.storage.parquet import write_table
from tests.support import assert_same_rows, make_df

NUM_ROWS = 8_000


@pytest.fixture(scope="module")
def items(spark):
    """Build three months of enriched rows with random text. 1% of order items are duplicated in a different month."""
    column_exprs = {
        "order_id": "md5(string(id - int(id % 100 = 1)))",
        "order_purchase_timestamp": "make_timestamp_ntz(2018, 1 + id % 3, 1, 0, 0, 0)",
        "order_purchase_date": "make_date(2018, 1 + id % 3, 1)",
        "customer_state": "id % 5",
        "total_item_value": "id % 7",
    }

    def make_column(name, data_type):
        return (
            expr(
                column_exprs.get(
                    name, f"md5('{name}' || id)" if data_type == "string" else "NULL"
                )
            )
            .cast(data_type)
            .alias(name)
        )

    columns = [
        make_column(field.name, field.dataType.simpleString())
        for field in ENRICHED_SCHEMA
    ]
    return write_table(spark.range(NUM_ROWS, numPartitions=4).select(columns))


def measure_shuffle_bytes(spark, action) -> int:
    """Return the shuffle bytes written by ``action``. Files are polled as it runs, since Spark may delete them early."""
    local_dir = Path(spark.conf.get("spark.local.dir"))
    file_sizes = {}
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*.data"))
    with ThreadPoolExecutor(1) as pool:
        future, is_done = pool.submit(action), False
        while not is_done:
            is_done = bool(wait([future], timeout=0.05).done)
            for file in (
                set(local_dir.glob("blockmgr-*/*/shuffle_*.data")) - existing_files
            ):
                with suppress(FileNotFoundError):
                    file_sizes[file] = file.stat().st_size
    future.result()
    return sum(file_sizes.values())


def measure_stored_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_duplicates_are_never_classified_as_unique_regardless_of_filter_size(
    spark, words
):
    input_rows = [(key, 0) for key in (None, *range(300))] + [
        (key, 1) for key in (None, *range(30))
    ]
    unique_rows, candidate_rows = (
        df.collect()
        for df in split_duplicate_candidates(
            make_df(spark, "k int, n int", input_rows), ["k"], words
        )
    )
    assert_same_rows(unique_rows + candidate_rows, input_rows)
    assert len(unique_rows) > 100 and {row.k for row in unique_rows} <= set(
        range(30, 300)
    )


def test_row_comparison_detects_subtle_differences(spark):
    schema = (
        "a string, b string, at timestamp_ntz, amount double, total_item_value double"
    )
    noon = datetime(2018, 1, 1, 12)
    later = datetime(2018, 1, 1, 12, 0, 0, 1)
    pairs = [
        (("x,1:y", "z", noon, 1.0), ("x", "y,1:z", noon, 1.0)),
        (("x", None, noon, 2.0), (None, "x", noon, 2.0)),
        ((None, None, noon, 3.0), ("", None, noon, 3.0)),
        ((None, None, noon, 4.0), ("-1", None, noon, 4.0)),
        (("x", "y", noon, 5.0), ("x", "y", later, 5.0)),
        (("x", "y", noon, 0.3), ("x", "y", noon, 0.1 + 0.2)),
        (("equal", "y", noon, 0.0), ("equal", "y", noon, -0.0)),
        (("equal", "y", noon, float("nan")), ("equal", "y", noon, -float("nan"))),
    ]
    published_df, target_df = (
        make_df(spark, schema, [(*row, 1.0) for row in side]) for side in zip(*pairs)
    )
    assert compare_rows(published_df, {"t": target_df}).first()[1:5] == (8, 8, 6, 6)
