WITH links (from_table, to_table, key_column) AS (VALUES
    ('raw_orders', 'raw_order_items', 'order_id'), ('raw_order_items', 'raw_orders', 'order_id'),
    ('raw_orders', 'raw_payments', 'order_id'), ('raw_payments', 'raw_orders', 'order_id'),
    ('raw_orders', 'raw_reviews', 'order_id'), ('raw_reviews', 'raw_orders', 'order_id'),
    ('raw_orders', 'raw_customers', 'customer_id'), ('raw_order_items', 'raw_products', 'product_id'),
    ('raw_order_items', 'raw_sellers', 'seller_id'), ('raw_products', 'category_translation', 'product_category_name')
), keys (table_name, key_column, key_value) AS (
    SELECT 'raw_orders', unnest(['order_id', 'customer_id']), unnest([order_id, customer_id]) FROM raw_orders
    UNION ALL SELECT 'raw_order_items', unnest(['order_id', 'product_id', 'seller_id']),
                     unnest([order_id, product_id, seller_id]) FROM raw_order_items
    UNION ALL SELECT 'raw_payments', 'order_id', order_id FROM raw_payments
    UNION ALL SELECT 'raw_reviews', 'order_id', order_id FROM raw_reviews
    UNION ALL SELECT 'raw_customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_sellers', 'seller_id', seller_id FROM raw_sellers
    UNION ALL SELECT 'raw_products', unnest(['product_id', 'product_category_name']),
                     unnest([product_id, product_category_name]) FROM raw_products
    UNION ALL SELECT 'category_translation', 'product_category_name', product_category_name FROM category_translation
), counts AS (
    SELECT *, count(*) AS n FROM keys GROUP BY ALL
)
SELECT links.*,
       coalesce(sum(origin.n) FILTER (origin.key_value IS NULL), 0)::BIGINT AS null_key_rows,
       coalesce(sum(origin.n) FILTER (origin.key_value IS NOT NULL AND target.n IS NULL), 0)::BIGINT AS unmatched_rows,
       coalesce(sum(origin.n) FILTER (target.n = 1), 0)::BIGINT AS single_match_rows,
       coalesce(sum(origin.n) FILTER (target.n > 1), 0)::BIGINT AS multi_match_rows
FROM links
LEFT JOIN counts origin ON origin.table_name = from_table AND origin.key_column = links.key_column
LEFT JOIN counts target
    ON target.table_name = to_table AND target.key_column = links.key_column AND target.key_value = origin.key_value
GROUP BY ALL
