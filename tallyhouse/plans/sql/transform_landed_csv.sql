-- uses: landed_values, csv_scan_orders, csv_scan_order_items, csv_scan_reviews
WITH raw_orders AS (SELECT * EXCLUDE (file_name) FROM csv_scan_orders),
raw_order_items AS (SELECT * EXCLUDE (file_name, total_item_value) FROM csv_scan_order_items),
raw_reviews AS (SELECT * FROM csv_scan_reviews),
raw_customers AS (
    SELECT fields[1] AS customer_id, fields[2] AS customer_unique_id, fields[4] AS customer_city,
           fields[5] AS customer_state
    FROM landed_values WHERE source_table = 'raw_customers'
),
raw_products AS (
    SELECT fields[1] AS product_id, fields[2] AS product_category_name
    FROM landed_values WHERE source_table = 'raw_products'
),
raw_sellers AS (
    SELECT fields[1] AS seller_id, fields[3] AS seller_city, fields[4] AS seller_state
    FROM landed_values WHERE source_table = 'raw_sellers'
),
raw_payments AS (
    SELECT fields[1] AS order_id, ints[2] AS payment_sequential, fields[3] AS payment_type, doubles[5] AS payment_value
    FROM landed_values WHERE source_table = 'raw_payments'
),
category_translation AS (
    SELECT fields[1] AS product_category_name, fields[2] AS product_category_name_english
    FROM landed_values WHERE source_table = 'category_translation'
)
SELECT * FROM (${orders_enriched})
