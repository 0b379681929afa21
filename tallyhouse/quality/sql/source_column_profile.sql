-- uses: declared_columns
WITH all_rows AS (
    SELECT 'raw_orders' AS source_table, COLUMNS(*)::VARCHAR FROM raw_orders
    UNION ALL BY NAME SELECT 'raw_order_items' AS source_table, COLUMNS(*)::VARCHAR FROM raw_order_items
    UNION ALL BY NAME SELECT 'raw_customers' AS source_table, COLUMNS(*)::VARCHAR FROM raw_customers
    UNION ALL BY NAME SELECT 'raw_products' AS source_table, COLUMNS(*)::VARCHAR FROM raw_products
    UNION ALL BY NAME SELECT 'raw_sellers' AS source_table, COLUMNS(*)::VARCHAR FROM raw_sellers
    UNION ALL BY NAME SELECT 'raw_payments' AS source_table, COLUMNS(*)::VARCHAR FROM raw_payments
    UNION ALL BY NAME SELECT 'raw_reviews' AS source_table, COLUMNS(*)::VARCHAR FROM raw_reviews
    UNION ALL BY NAME SELECT 'category_translation' AS source_table, COLUMNS(*)::VARCHAR FROM category_translation
    UNION ALL BY NAME SELECT 'raw_geolocation' AS source_table, COLUMNS(*)::VARCHAR FROM raw_geolocation
), cells AS (
    SELECT *, true AS is_cell
    FROM all_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_table))))
), typed AS (
    SELECT *, if(declared_type = 'string', cell, NULL) AS words,
           if(declared_type IN ('int', 'double'), cell, NULL)::DOUBLE AS number,
           if(declared_type = 'timestamp', cell, NULL)::TIMESTAMP AS moment
    FROM declared_columns LEFT JOIN cells USING (source_table, column_name)
)
SELECT source_table AS table_name, column_name, count(is_cell) AS row_count, count(is_cell) - count(cell) AS null_rows,
       count(*) FILTER (words LIKE ' %' OR words LIKE '% ') AS padded_rows, max(length(words))::INT AS longest,
       count(*) FILTER (number < 0) AS negative_rows, min(number) AS lowest, max(number) AS highest,
       min(moment) AS earliest, max(moment) AS latest
FROM typed GROUP BY ALL
