"""Tests for the built-in queries: output schemas, parity with reference SQL, and empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.tables import read_table
from tests.llm.corpus import run_reference_sql, write_corpus
from tests.support import assert_same_rows

COLUMNS = {
    "quality_rules": """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, base_failed boolean, kept boolean, matched_rule string""",
    "minhash_near_dedup": "doc_id long, n_shingles long, component_id long, kept boolean",
    "nearest_neighbours": "query_id long, rank int, vec_id long, score double",
    "source_mixing": """doc_id long, text string, lang string, source string, n_chars long, copy long,
        shuffle_key double""",
    "html_extraction": "page_id long, url string, text string, n_chars long",
    "line_dedup": "doc_id long, n_lines long, n_dropped long, kept_sha256 string",
    "sentencepiece_encoding": "doc_id long, token_ids array<int>, n_tokens long, round_trips boolean",
    "kd_tree_sharding": "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    "chat_perspectives": """conv_id long, part long, assistant string, text string,
        mask_spans array<struct<start:long,end:long>>, token_ids array<int>, loss_mask array<boolean>""",
}


@pytest.fixture(scope="module")
def results(
    spark, sample_dir, tmp_path_factory
) -> Iterator[dict[tuple[str, str], Future]]:
    data_dirs = {
        "sample": sample_dir,
        "empty": write_corpus(spark, tmp_path_factory.mktemp("empty")),
    }

    def run_query(name: str, dataset: str):
        result_df = getattr(queries, name)(spark, data_dirs[dataset])
        return result_df.schema.simpleString(), result_df.collect()

    pool = ThreadPoolExecutor(4)
    yield {
        (name, dataset): pool.submit(run_query, name, dataset)
        for name in COLUMNS
        for dataset in data_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "empty"])
@pytest.mark.parametrize("name", COLUMNS)
def test_output_schema_matches_for_sample_and_empty_inputs(results, name, dataset):
    schema, rows = results[name, dataset].result()
    assert schema == StructType.fromDDL(COLUMNS[name]).simpleString()
    assert bool(rows) == (dataset == "sample")


@pytest.mark.parametrize("name", ["minhash_near_dedup", "line_dedup"])
def test_query_matches_reference_sql(spark, results, sample_dir, name):
    assert_same_rows(
        results[name, "sample"].result()[1],
        run_reference_sql(name, read_table(spark, sample_dir, "documents")),
    )


def test_sample_shards_are_balanced_with_contiguous_slots(results):
    rows = results["kd_tree_sharding", "sample"].result()[1]
    mean_shard_size = sum(row.size for row in rows) / queries.SHARDS
    max_row_size = max(row.size for row in rows)
    for shard in range(queries.SHARDS):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_row_size
        )


def test_cli_writes_query_output(spark, sample_dir, tmp_path):
    main(["html_extraction", "--data", sample_dir, "--output", str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == read_table(spark, sample_dir, "pages").count()
    )
    assert {query.__name__ for query in queries.QUERIES} == set(COLUMNS)
