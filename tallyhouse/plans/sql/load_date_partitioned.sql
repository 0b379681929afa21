-- uses: orders_enriched
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, count(*) AS rows_written, count(*) AS rows_in_target,
       min(order_purchase_date) AS first_date, max(order_purchase_date) AS last_date,
       sum(total_item_value) AS total_item_value
FROM orders_enriched GROUP BY ALL
