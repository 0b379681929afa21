-- uses: orders_enriched
WITH lengths AS (
    FROM (SELECT list(length(COLUMNS(*)::VARCHAR)) FROM orders_enriched)
    UNPIVOT INCLUDE NULLS (lengths FOR column_name IN (COLUMNS(*)))
), limits AS (
    SELECT *, CASE
        WHEN column_name LIKE '%_id' AND column_name <> 'order_item_id' THEN 50
        WHEN column_name IN ('order_status', 'payment_type') THEN 30
        WHEN column_name LIKE '%_city' OR column_name LIKE 'product_category%' THEN 100
        WHEN column_name LIKE '%_state' THEN 2 END AS max_length
    FROM lengths
)
SELECT column_name, true AS is_present, max_length, if(max_length > 0, list_max(lengths), NULL)::INT AS longest,
       coalesce(len([n FOR n IN lengths IF n > max_length]), 0) AS too_long_rows,
       coalesce(len(lengths) - list_count(lengths), 0) AS null_rows,
       if(too_long_rows > 0 OR column_name = 'order_purchase_date' AND null_rows > 0, 'fail', 'pass') AS status
FROM limits
