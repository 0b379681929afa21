-- uses: monthly_trend, top_categories, state_delivery_ranking, payment_share
SELECT 'kpi' AS dataset, 1::BIGINT AS row_count, NULL::VARCHAR AS first_label
UNION ALL SELECT unnest(['monthly_orders_revenue', 'monthly_on_time']), count(*), min(year_month) FROM monthly_trend
UNION ALL SELECT 'category_revenue', count(*), arg_min(product_category_name_english, bar_position) FROM top_categories
UNION ALL SELECT 'category_volume_vs_revenue', count(*), arg_min(product_category_name_english, revenue_rank)
FROM top_categories
UNION ALL SELECT 'state_on_time', count(*), arg_min(customer_state, on_time_rank) FROM state_delivery_ranking
UNION ALL SELECT 'delivery_vs_review', count(*), arg_min(customer_state, volume_rank) FROM state_delivery_ranking
UNION ALL SELECT unnest(['payment_share', 'payment_value_by_type']), count(*), arg_min(payment_type, value_rank)
FROM payment_share
