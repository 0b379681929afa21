-- uses: customer_orders
WITH used AS (
    SELECT * FROM customer_orders
    WHERE customer_state IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS backlog_date
    FROM used
)
SELECT backlog_date, customer_state, count(*) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE < backlog_date) AS overdue_orders
FROM calendar JOIN used
    ON purchase_date <= backlog_date AND backlog_date < coalesce(order_delivered_customer_date::DATE, 'infinity')
GROUP BY ALL
