-- uses: customer_orders, order_costs
WITH buyers AS (
    SELECT customer_unique_id, (max(max(purchase_date)) OVER () - max(purchase_date))::INT AS recency_days,
           count(*) AS total_orders, coalesce(sum(due_cents), 0)::BIGINT AS spend_cents
    FROM customer_orders LEFT JOIN order_costs USING (order_id)
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
