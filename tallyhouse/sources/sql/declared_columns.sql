-- The columns of the nine CSV sources, as the Parquet tables declare them.
SELECT table_name AS source_table, ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS declared_type
FROM information_schema.columns
WHERE table_name IN ('raw_orders', 'raw_order_items', 'raw_customers', 'raw_products', 'raw_sellers', 'raw_payments',
                     'raw_reviews', 'category_translation', 'raw_geolocation')
