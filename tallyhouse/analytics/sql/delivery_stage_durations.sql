-- uses: unique_orders
SELECT year_month, stage, count(*) AS total_orders, avg(duration) / 86400 AS avg_days,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] / 86400 AS median_days,
       list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] / 86400 AS p90_days
FROM (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
           date_diff('second', order_purchase_timestamp, order_approved_at) AS approval,
           date_diff('second', order_approved_at, order_delivered_carrier_date) AS handling,
           date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) AS transit
    FROM unique_orders WHERE order_purchase_timestamp IS NOT NULL
) UNPIVOT (duration FOR stage IN (approval, handling, transit))
GROUP BY year_month, stage
