-- uses: stg_orders, fct_orders, dim_product, dim_customer, dim_seller, dim_date
-- uses: agg_monthly_orders, agg_category_performance, agg_delivery_performance, agg_payment_analysis
SELECT 'stg_orders' AS model, 'orders_enriched' AS reads_from, 'view' AS materialization, count(*) AS row_count
FROM stg_orders
UNION ALL SELECT 'fct_orders', 'stg_orders', 'table', count(*) FROM fct_orders
UNION ALL SELECT 'dim_product', 'stg_orders', 'table', count(*) FROM dim_product
UNION ALL SELECT 'dim_customer', 'stg_orders', 'table', count(*) FROM dim_customer
UNION ALL SELECT 'dim_seller', 'stg_orders', 'table', count(*) FROM dim_seller
UNION ALL SELECT 'dim_date', 'stg_orders', 'table', count(*) FROM dim_date
UNION ALL SELECT 'agg_monthly_orders', 'fct_orders', 'table', count(*) FROM agg_monthly_orders
UNION ALL SELECT 'agg_category_performance', 'fct_orders', 'table', count(*) FROM agg_category_performance
UNION ALL SELECT 'agg_delivery_performance', 'fct_orders', 'table', count(*) FROM agg_delivery_performance
UNION ALL SELECT 'agg_payment_analysis', 'fct_orders', 'table', count(*) FROM agg_payment_analysis
