"""Tests for landing, publishing and loading data, covering on-disk state and rerun behavior."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.publishing import publish_enriched
from tallyhouse.plans.verified_loads import compare_rows
from tallyhouse.reports.dashboard import dashboard_refresh
from tallyhouse.reports.drilldown import fact_drilldown
from tallyhouse.sources.schemas import INT, ORDERS, TEXT, UPLOADS, schema_of
from tallyhouse.storage import scratch
from tallyhouse.storage.files import read_files, write_files
from tallyhouse.storage.parquet import publish, read_folder, write_table
from tallyhouse.storage.paths import SharedPath
from tallyhouse.storage.scratch import create_scratch_folder, get_shared_folder
from tests.made_up import parse_ts
from tests.support import assert_same_rows, list_data_files, make_df

PAIR_SCHEMA = schema_of(a=INT, b=TEXT)


def read_columns(path: Path, *columns: str) -> list[tuple]:
    return list(zip(*pq.ParquetFile(path).read(list(columns)).to_pydict().values()))


def is_sorted(rows: list[tuple]) -> bool:
    return rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )


def test_special_file_names_round_trip_without_path_traversal(spark, tmp_path):
    names = [
        "../up.csv",
        "_hidden.csv",
        ".csv",
        "a b+c%20:[é]*.csv",
        "line\nbreak.csv",
        "A.csv",
        "a.csv",
        "100%.csv",
    ]
    files = [
        (name + suffix, content)
        for name in names
        for suffix, content in [("", name.encode()), (".gz", b"")]
    ]
    folder = tmp_path / "raw zone"
    assert write_files(
        make_df(spark, "name string, content binary", files), str(folder)
    ) == len(files)
    assert list(tmp_path.iterdir()) == [folder] and len(list(folder.iterdir())) == len(
        files
    )
    assert_same_rows(read_files(spark, str(folder)), files)


def test_publish_overwrites_target_and_reads_only_parquet_by_column_name(
    spark, tmp_path
):
    staging_dir = str(tmp_path / "work")
    target_dir = str(tmp_path / "zone")
    for _ in range(2):
        write_table(
            make_df(
                spark,
                "b string, surplus int, a int",
                [("x", 0, 1), ("x", 0, 1), (None, 0, 2)],
            ),
            staging_dir,
        )
        (tmp_path / "work" / "readme.txt").write_text("not data")
        assert publish(spark, staging_dir, target_dir, PAIR_SCHEMA)
    assert_same_rows(
        read_folder(spark, target_dir, PAIR_SCHEMA), [(1, "x"), (1, "x"), (2, None)]
    )


def test_publish_leaves_target_unchanged_for_empty_source_or_overlapping_paths(
    spark, tmp_path
):
    target_dir = str(tmp_path / "zone")
    write_table(make_df(spark, PAIR_SCHEMA, [(1, "x")]), target_dir)
    original_files = list_data_files(target_dir)
    (tmp_path / "work").mkdir()
    (tmp_path / "work" / "readme.txt").write_text("not data")

    assert not publish(spark, str(tmp_path / "work"), target_dir, PAIR_SCHEMA)
    assert not publish(spark, str(tmp_path / "missing"), target_dir, PAIR_SCHEMA)
    write_table(make_df(spark, PAIR_SCHEMA, []), str(tmp_path / "rowless"))
    assert not publish(spark, str(tmp_path / "rowless"), target_dir, PAIR_SCHEMA)
    with pytest.raises(ValueError, match="one contains the other"):
        publish(spark, target_dir, str(tmp_path), PAIR_SCHEMA)
    assert list_data_files(target_dir) == original_files


def add_corrupt_file(folder: Path) -> None:
    """Add a Parquet file with corrupt data pages and an intact footer, so its row count is still readable."""
    file = max(folder.rglob("part-*.parquet"), key=lambda path: path.stat().st_size)
    content = file.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    corrupt_content = (
        b"PAR1".ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
    )
    file.with_name("part-spoiled.parquet").write_bytes(corrupt_content)


@pytest.mark.parametrize(
    "was_published", [True, False], ids=["publication", "plain table"]
)
def test_publish_preserves_rows_on_failure_and_replaces_all_files_on_success(
    spark, tmp_path, was_published
):
    staging_dir = str(tmp_path / "work")
    target_dir = str(tmp_path / "zone")
    write_table(
        make_df(spark, PAIR_SCHEMA, [(1, "old")]),
        staging_dir if was_published else target_dir,
    )
    assert publish(spark, staging_dir, target_dir, PAIR_SCHEMA) == was_published
    original_files = list_data_files(target_dir)

    write_table(make_df(spark, PAIR_SCHEMA, [(2, "new")]), staging_dir)
    add_corrupt_file(tmp_path / "work")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish(spark, staging_dir, target_dir, PAIR_SCHEMA)
    assert_same_rows(read_folder(spark, target_dir, PAIR_SCHEMA), [(1, "old")])

    write_table(make_df(spark, PAIR_SCHEMA, [(2, "new")]), staging_dir)
    assert (
        publish(spark, staging_dir, target_dir, PAIR_SCHEMA)
        and not list_data_files(target_dir) & original_files
    )
    assert_same_rows(read_folder(spark, target_dir, PAIR_SCHEMA), [(2, "new")])


def test_compare_rows_counts_duplicates_and_is_null_safe(spark):
    schema = "order_id string, total_item_value double"
    published_df = make_df(spark, schema, [("a", 1.0), ("a", 1.0), ("b", None)])
    target_df = make_df(
        spark, schema, [("a", 1.0), ("b", None), ("b", None), ("B", 2.5)]
    )
    assert_same_rows(
        compare_rows(published_df, {"t": target_df}), [("t", 3, 4, 1, 2, 2, 3.5)]
    )


def test_drilldown_reads_only_requested_month_partitions(spark, five_orders_dir):
    date_range = {"first_date": date(2017, 12, 24), "last_date": date(2018, 1, 6)}
    result_df = fact_drilldown(
        spark, five_orders_dir, state="SP", category="alpha", **date_range
    )
    assert_same_rows(result_df, [("SP", "alpha", 1, 2, 33.0, 3.5)])
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "partition_month=2018-01"
    }


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert first.startswith(f"{SharedPath(spark, get_shared_folder(spark))}/")


def test_missing_checkpoint_dir_falls_back_to_warehouse_locally_and_raises_on_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.not.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda _: None)
    assert get_shared_folder(spark).startswith(
        f"{spark.conf.get('spark.sql.warehouse.dir')}/"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        get_shared_folder(spark)


def test_marker_file_cannot_be_created_twice(spark, tmp_path):
    marker = SharedPath(spark, str(tmp_path)) / "done"
    marker.create_text("olá")
    with pytest.raises(FileExistsError):
        marker.create_text("again")
    assert marker.read_text() == "olá"
