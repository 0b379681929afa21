WITH keys (table_name, has_key, copies, versions) AS (
    SELECT 'raw_orders', order_id IS NOT NULL, count(*), count(DISTINCT t) FROM raw_orders t GROUP BY order_id
    UNION ALL SELECT 'raw_order_items', order_id || order_item_id IS NOT NULL, count(*), count(DISTINCT t)
    FROM raw_order_items t GROUP BY order_id, order_item_id
    UNION ALL SELECT 'raw_customers', customer_id IS NOT NULL, count(*), count(DISTINCT t)
    FROM raw_customers t GROUP BY customer_id
    UNION ALL SELECT 'raw_products', product_id IS NOT NULL, count(*), count(DISTINCT t)
    FROM raw_products t GROUP BY product_id
    UNION ALL SELECT 'raw_sellers', seller_id IS NOT NULL, count(*), count(DISTINCT t)
    FROM raw_sellers t GROUP BY seller_id
    UNION ALL SELECT 'raw_payments', order_id || payment_sequential IS NOT NULL, count(*), count(DISTINCT t)
    FROM raw_payments t GROUP BY order_id, payment_sequential
    UNION ALL SELECT 'raw_reviews', review_id || order_id IS NOT NULL, count(*), count(DISTINCT t)
    FROM raw_reviews t GROUP BY review_id, order_id
    UNION ALL SELECT 'category_translation', product_category_name IS NOT NULL, count(*), count(DISTINCT t)
    FROM category_translation t GROUP BY product_category_name
    UNION ALL SELECT unnest(['raw_orders', 'raw_order_items', 'raw_customers', 'raw_products', 'raw_sellers',
                             'raw_payments', 'raw_reviews', 'category_translation']), false, 0, 0
)
SELECT table_name, sum(copies)::BIGINT AS row_count, (sum(copies) FILTER (NOT has_key))::BIGINT AS null_key_rows,
       count(*) FILTER (has_key) AS distinct_keys, count(*) FILTER (has_key AND copies > 1) AS repeated_keys,
       count(*) FILTER (has_key AND versions > 1) AS conflicting_keys,
       row_count - null_key_rows - distinct_keys AS surplus_rows
FROM keys GROUP BY table_name
