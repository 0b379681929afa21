"""Tests for Poisson replication: distribution, source proportions and independence from partitioning."""

import math
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sign

from tallyhouse.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_sampling_rates,
    fixed_weights,
    temperature_weights,
)
from tests.llm.corpus import get_query_plan, with_conflicting_columns
from tests.support import assert_same_rows, make_df, make_session

SCHEMA = "doc_id long, text string, source string"


def make_web_heavy_corpus(spark):
    """Create a corpus of 36,000 web pages, 3,999 books each three times as long as a page, and a single note."""
    source_expr = "CASE WHEN id = 0 THEN 'note' WHEN id % 10 = 0 THEN 'books' ELSE 'web' END AS source"
    return spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 'xxx', 'x') AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf(spark):
    def compute_exact_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(-mean) * mean**count / math.factorial(count)
            for count in range(100)
        )
        return sum(cdf <= probability for cdf in accumulate(pmf))

    cases = list(
        product((0.0, 0.01, 0.36, 0.37, 0.5, 0.99, 1 - 1e-9), (0.0, 0.2, 1.0, 16.0))
    )
    quantile = poisson_quantile(col("chance"), col("mean"))
    result_df = make_df(spark, "chance double, mean double", cases).select(
        "*", quantile
    )
    assert_same_rows(
        result_df, [(*case, compute_exact_quantile(*case)) for case in cases]
    )


def test_matches_target_proportions_including_single_document_source(spark):
    df = make_web_heavy_corpus(spark)
    rates = compute_sampling_rates(
        df, fixed_weights({"web": 3, "books": 5, "note": 2, "absent": 9}), epochs=2
    )
    mixed_df = mix_sources(df, rates)
    proportions = mixed_df.groupBy("source").agg(F.sum(length("text")) / 96_000)
    assert_same_rows(
        proportions, [("web", 0.3), ("books", 0.5), ("note", 0.2)], tolerance=0.012
    )
    assert mixed_df.groupBy("doc_id", "copy").count().filter("count > 1").isEmpty()
    sampled_count = (
        mixed_df.filter("source = 'web'").select("doc_id").distinct().count()
    )
    assert sampled_count / 36_000 == pytest.approx(1 - math.exp(-0.8), abs=0.01)


def test_order_is_shuffled_and_deterministic_across_partition_counts(spark, capsys):
    def build_mixture(session, seed=0):
        df = (
            make_web_heavy_corpus(session).filter("doc_id < 3000").repartition("doc_id")
        )
        return mix_sources(
            df, compute_sampling_rates(df, temperature_weights(0.5)), seed
        )

    shuffled_rows = build_mixture(spark).collect()
    assert (
        shuffled_rows
        == build_mixture(
            make_session(spark, {"spark.sql.shuffle.partitions": "3"})
        ).collect()
    )
    assert (
        shuffled_rows
        == sorted(shuffled_rows, key=lambda row: row.shuffle_key)
        != build_mixture(spark, seed=1).collect()
    )
    assert sum(row.doc_id for row in shuffled_rows[:500]) / 500 == pytest.approx(
        1500, rel=0.1
    )
    assert not any(
        keyword in get_query_plan(build_mixture(spark), capsys)
        for keyword in ("Python", "Arrow")
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [(1, "ab", None), (1, "ab", None), (None, "é" * 100_000, "a")]
    rows += [(2, None, "a"), (3, "", "void"), (4, "x", "b")]
    df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "rate", "row", "copy", "size"
    )
    rates = compute_sampling_rates(
        df, fixed_weights({None: 1, "a": 1, "void": 1}), 20, size=sign(length("text"))
    )
    assert_same_rows(
        rates.select("source", "rate"), [(None, 20.0), ("a", 40.0), ("b", 0.0)]
    )

    mixed_df = mix_sources(df, rates)
    assert (
        mixed_df.columns == [*df.columns, "shuffle_key"]
        and dict(mixed_df.dtypes)["copy"] == "bigint"
    )
    assert_same_rows(
        mixed_df.drop("copy", "shuffle_key").distinct(),
        [(*row, *["theirs"] * 3) for row in rows[1:4]],
    )


def test_empty_weights_yield_no_rows_and_negative_weight_raises(spark):
    df = make_df(spark, SCHEMA, [(1, "x", "a")])
    assert mix_sources(df, compute_sampling_rates(df, fixed_weights({}))).isEmpty()
    with pytest.raises(ValueError):
        fixed_weights({"a": -1})
