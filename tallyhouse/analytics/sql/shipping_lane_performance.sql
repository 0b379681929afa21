-- uses: fct_orders
SELECT seller_state, customer_state, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (NOT is_on_time) AS late_orders, late_orders / total_orders AS late_share,
       count(*) AS total_order_items, avg(delivery_days) AS avg_delivery_days, avg(freight_value) AS avg_freight_value
FROM fct_orders
WHERE seller_state || customer_state IS NOT NULL AND delivery_days + estimated_delivery_days IS NOT NULL
GROUP BY seller_state, customer_state
