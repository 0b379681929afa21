-- uses: fct_orders
SELECT order_item_key, target, if(target = 'customer_state', 'error', 'warn') AS severity, order_id, order_item_id,
       order_purchase_date
FROM (
    SELECT *, 'customer_state' AS target FROM fct_orders WHERE customer_state IS NULL
    UNION ALL SELECT *, 'total_item_value' FROM fct_orders WHERE total_item_value IS NULL
    UNION ALL SELECT *, 'price >= 0' FROM fct_orders WHERE price < 0
    UNION ALL SELECT *, 'total_item_value >= 0' FROM fct_orders WHERE total_item_value < 0
)
