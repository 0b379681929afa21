-- uses: orders_enriched
SELECT customer_state, count(*) AS row_count, count(DISTINCT order_id) AS total_orders,
       min(order_purchase_date) AS first_date, max(order_purchase_date) AS last_date,
       sum(total_item_value) AS total_item_value
FROM orders_enriched GROUP BY ALL
