-- uses: unique_orders, unique_items
WITH daily AS (
    SELECT seller_id, order_purchase_timestamp::DATE AS purchase_date, count(DISTINCT order_id) AS total_orders,
           sum(coalesce(round(price * 100), 0))::BIGINT AS revenue_cents
    FROM unique_items JOIN unique_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(total_orders) OVER recent)::BIGINT AS orders_30d,
       (sum(revenue_cents) OVER recent)::BIGINT AS revenue_cents_30d
FROM daily
WINDOW recent AS (PARTITION BY seller_id ORDER BY purchase_date RANGE INTERVAL 29 DAY PRECEDING)
