-- uses: fct_orders
SELECT order_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state, delivery_days, is_on_time,
       payment_type, review_score, count(order_item_id) OVER whole AS item_count,
       count(DISTINCT seller_id) OVER whole AS seller_count,
       count(DISTINCT product_category_name_english) OVER whole AS category_count,
       sum(total_item_value) OVER whole AS order_value
FROM fct_orders WHERE order_id IS NOT NULL
WINDOW whole AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1
