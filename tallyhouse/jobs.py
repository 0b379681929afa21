"""Registry of jobs that run on a folder of raw Parquet tables, keyed by name. Each takes ``(spark, data_dir)``."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tallyhouse.analytics import (
    buyers,
    delivery,
    distance,
    estimates,
    growth,
    orders,
    payments,
    products,
    reputation,
    sellers,
)
from tallyhouse.ml import (
    attribution,
    categories,
    delivery_time,
    forecast,
    recommendations,
    segments,
    sentiment,
    topics,
)
from tallyhouse.models import build, dimensions, enriched, fact, marts, staging
from tallyhouse.plans import (
    database_load,
    incremental,
    incremental_run,
    landing,
    publishing,
    table_loads,
)
from tallyhouse.quality import (
    checks,
    file_audit,
    monitoring,
    reconciliation,
    source_audits,
    suspect_values,
    table_definition,
)
from tallyhouse.reports import dashboard, drilldown, restatement
from tallyhouse.sources import uploads
from tallyhouse.streaming import (
    file_ingest,
    hourly_orders,
    monthly_mart,
    order_items,
    order_states,
    review_matches,
    sessions,
)

_JOBS = (
    build.build_models,
    dimensions.dim_product,
    dimensions.dim_customer,
    dimensions.dim_seller,
    dimensions.dim_date,
    enriched.orders_enriched,
    enriched.dominant_payment,
    enriched.review_score_per_order,
    enriched.translate_categories,
    fact.fct_orders,
    marts.agg_monthly_orders,
    marts.agg_category_performance,
    marts.agg_delivery_performance,
    marts.agg_payment_analysis,
    staging.stg_orders,
    database_load.jdbc_full_refresh,
    incremental.orders_upsert,
    incremental.fact_incremental_refresh,
    incremental.order_status_history,
    incremental_run.warehouse_incremental_run,
    landing.land_new_files,
    landing.raw_zone_manifest,
    landing.transform_landed_csv,
    publishing.publish_enriched,
    table_loads.load_date_partitioned,
    table_loads.load_clustered,
    table_loads.load_bucketed,
    uploads.csv_scan_orders,
    uploads.csv_scan_order_items,
    uploads.csv_scan_reviews,
    uploads.csv_infer_schema,
    checks.quality_report,
    checks.quality_failed_rows,
    file_audit.csv_ingest_audit,
    monitoring.source_freshness,
    monitoring.source_column_profile,
    reconciliation.revenue_reconciliation,
    reconciliation.payment_reconciliation,
    source_audits.source_key_audit,
    source_audits.join_coverage_audit,
    source_audits.order_timeline_violations,
    suspect_values.price_outliers,
    suspect_values.city_spelling_variants,
    table_definition.check_load_contract,
    dashboard.dashboard_refresh,
    dashboard.kpi_summary,
    dashboard.monthly_trend,
    dashboard.top_categories,
    dashboard.state_delivery_ranking,
    dashboard.payment_share,
    drilldown.fact_drilldown,
    drilldown.revenue_cube,
    restatement.monthly_restatement,
    buyers.customer_cohort_retention,
    buyers.customer_rfm,
    delivery.order_on_time_by_state,
    delivery.delivery_review_correlation,
    delivery.delivery_stage_durations,
    delivery.shipping_lane_performance,
    distance.freight_by_distance,
    estimates.approx_customer_counts,
    estimates.approx_rolling_buyers,
    estimates.approx_delivery_quantiles,
    estimates.approx_hot_keys,
    growth.monthly_growth,
    growth.seasonal_peak_days,
    orders.order_summary,
    orders.open_order_backlog,
    orders.order_fulfilment_funnel,
    payments.payment_mix_monthly,
    payments.payment_type_by_order_value,
    products.product_revenue_concentration,
    products.product_pairs,
    products.copurchase_components,
    sellers.top_sellers_per_category,
    sellers.seller_rolling_revenue,
    sellers.seller_late_handover,
    reputation.seller_score_as_of_purchase,
    file_ingest.stream_ingest_files,
    hourly_orders.stream_hourly_orders,
    monthly_mart.stream_monthly_mart,
    order_items.stream_dedup_order_items,
    order_states.stream_latest_order_state,
    review_matches.stream_order_review_match,
    sessions.stream_purchase_sessions,
    attribution.delay_attribution,
    categories.category_imputation,
    delivery_time.delivery_days_estimate,
    delivery_time.late_delivery_risk,
    forecast.daily_order_forecast,
    recommendations.product_recommendations,
    segments.customer_segments,
    sentiment.review_text_sentiment,
    topics.review_complaint_topics,
)
JOBS: Mapping[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
