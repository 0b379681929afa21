-- uses: stg_orders, fct_orders, dim_product, dim_customer, dim_seller, dim_date
-- uses: agg_monthly_orders, agg_category_performance, agg_delivery_performance, agg_payment_analysis
WITH keys (model, target, key_values) AS (
    SELECT 'fct_orders', 'order_item_key', list(order_item_key) FROM fct_orders
    UNION ALL SELECT 'dim_product', 'product_category_name_english', list(product_category_name_english)
    FROM dim_product
    UNION ALL SELECT 'dim_seller', 'seller_id', list(seller_id) FROM dim_seller
    UNION ALL SELECT 'dim_date', 'date_key', list(date_key::VARCHAR) FROM dim_date
    UNION ALL SELECT 'agg_monthly_orders', 'year_month', list(year_month) FROM agg_monthly_orders
    UNION ALL SELECT 'agg_category_performance', 'product_category_name_english', list(product_category_name_english)
    FROM agg_category_performance
    UNION ALL SELECT 'agg_delivery_performance', 'customer_state', list(customer_state) FROM agg_delivery_performance
    UNION ALL SELECT 'agg_payment_analysis', 'payment_type', list(payment_type) FROM agg_payment_analysis
), key_counts AS (
    SELECT model, target, key_value, count(*) AS copies
    FROM (SELECT model, target, unnest(key_values) AS key_value FROM keys) GROUP BY ALL
), outcomes (model, check_name, target, failures) AS (
    SELECT model, 'not_null', target, coalesce(max(copies) FILTER (key_value IS NULL), 0)
    FROM keys LEFT JOIN key_counts USING (model, target) GROUP BY ALL
    UNION ALL SELECT model, 'unique', target, count(key_value) FILTER (copies > 1)
    FROM keys LEFT JOIN key_counts USING (model, target) GROUP BY ALL
    UNION ALL SELECT 'stg_orders', 'not_null', unnest(['order_id', 'order_purchase_date', 'customer_state',
                                                       'total_item_value']),
                     count(*) - unnest([count(order_id), count(order_purchase_date), count(customer_state),
                                        count(total_item_value)])
    FROM stg_orders
    UNION ALL SELECT 'fct_orders', 'not_null', unnest(['order_purchase_date', 'customer_state', 'total_item_value']),
                     count(*) - unnest([count(order_purchase_date), count(customer_state), count(total_item_value)])
    FROM fct_orders
    UNION ALL SELECT 'fct_orders', 'expression', unnest(['price >= 0', 'total_item_value >= 0']),
                     unnest([count(*) FILTER (price < 0), count(*) FILTER (total_item_value < 0)])
    FROM fct_orders
    UNION ALL SELECT 'dim_customer', 'not_null', 'customer_state', count(*) - count(customer_state) FROM dim_customer
    UNION ALL SELECT 'agg_monthly_orders', 'not_null', 'total_orders', count(*) - count(total_orders)
    FROM agg_monthly_orders
)
SELECT model, check_name, target,
       if(check_name = 'expression' OR target = 'total_item_value', 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM outcomes
