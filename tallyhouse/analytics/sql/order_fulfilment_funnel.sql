-- uses: unique_orders
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS placed_orders,
       count(order_approved_at) AS approved_orders, count(order_delivered_carrier_date) AS shipped_orders,
       count(order_delivered_customer_date) AS delivered_orders,
       count(*) FILTER (order_id IN (SELECT order_id FROM raw_reviews WHERE review_score NOTNULL)) AS reviewed_orders,
       count(*) FILTER (order_status IN ('canceled', 'unavailable')) AS abandoned_orders,
       count(order_delivered_customer_date) / count(*) AS delivered_share
FROM unique_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY year_month
