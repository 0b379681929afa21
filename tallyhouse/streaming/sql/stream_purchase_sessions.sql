-- uses: unique_customers
WITH purchases AS (
    SELECT DISTINCT customer_unique_id, order_id, order_purchase_timestamp AS moment
    FROM raw_orders JOIN unique_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY customer_unique_id ORDER BY moment) AS gap FROM purchases
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY customer_unique_id ORDER BY moment) AS n
    FROM gaps
)
SELECT customer_unique_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS purchases
FROM numbered GROUP BY customer_unique_id, n
