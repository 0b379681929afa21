-- uses: customer_orders
SELECT customer_state, strftime(purchase_date, '%Y-%m') AS year_month, count(*) AS total_orders,
       count(is_late) AS judged_orders, count(*) FILTER (NOT is_late) AS on_time_orders,
       on_time_orders / nullif(judged_orders, 0) AS on_time_share,
       avg(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date) / 86400)
           FILTER (is_late) AS avg_days_late
FROM (SELECT *, order_delivered_customer_date > order_estimated_delivery_date AS is_late FROM customer_orders)
WHERE customer_state IS NOT NULL GROUP BY customer_state, year_month
