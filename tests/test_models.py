"""Tests for the data models: hand-calculated results for five orders and consistency between layers."""

from datetime import date

import pytest

from tallyhouse.models.build import build_models, derive_models
from tallyhouse.models.enriched import enrich, orders_enriched
from tallyhouse.models.fact import fact_from_sources, build_fact_from_staging
from tallyhouse.reports.dashboard import headline_figures, leading_categories
from tallyhouse.sources.schemas import ITEMS
from tallyhouse.sources.tables import Sources
from tallyhouse.storage.parquet import write_table
from tests.made_up import item
from tests.support import assert_same_rows, list_data_files, make_df


@pytest.fixture(scope="module")
def models(spark, five_orders_dir):
    staging_df = write_table(enrich(Sources.from_parquet(spark, five_orders_dir)))
    return derive_models(staging_df, write_table(build_fact_from_staging(staging_df)))


def test_headline_figures(models):
    kpis_df = headline_figures(
        models["agg_monthly_orders"], models["agg_delivery_performance"]
    )
    assert_same_rows(kpis_df, [(4, 106.0, 11.75, 3.9375, 150.0)])


def test_fact_from_sources_matches_fact_from_staging_with_duplicates(
    spark, awkward_dir
):
    sources = Sources.from_parquet(spark, awkward_dir)
    staging_df = enrich(sources)
    assert_same_rows(
        fact_from_sources(sources),
        build_fact_from_staging(staging_df.union(staging_df).repartition(5)),
    )


def test_top_categories_compare_revenue_in_cents_with_nulls_first(spark):
    schema = "product_category_name_english string, total_orders long, total_revenue double, avg_review_score double"
    rows = [
        (name, 1, revenue, 5.0)
        for name, revenue in [("b", 0.1 + 0.2), ("a", 0.3), ("n", None), ("z", 0.1)]
    ]
    top_categories_df = leading_categories(make_df(spark, schema, rows), count=3)
    assert [row[:3] for row in top_categories_df.collect()] == [
        ("n", 1, 3),
        ("a", 2, 1),
        ("b", 3, 2),
    ]


def test_orders_enriched_overwrites_output_with_requested_file_count(
    spark, awkward_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "tallyhouse")
    row_count = orders_enriched(spark, awkward_dir, str(tmp_path)).count()
    assert [
        path.name.endswith(".snappy.parquet") for path in list_data_files(tmp_path)
    ] == [True] * 8
    assert f"Wrote {row_count} rows" in caplog.text

    assert (
        orders_enriched(spark, awkward_dir, str(tmp_path), files=3).count() == row_count
    )
    assert len(list_data_files(tmp_path)) == 3
