SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start, hour_start + INTERVAL 1 HOUR AS hour_end,
       count(DISTINCT order_id) AS total_orders
FROM raw_orders WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY hour_start
