-- uses: customer_orders
WITH purchases AS (
    SELECT *, min(purchase_date) OVER (PARTITION BY customer_unique_id) AS first_date
    FROM customer_orders WHERE customer_unique_id IS NOT NULL
), cohorts AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month, count(DISTINCT customer_unique_id) AS cohort_size
    FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', first_date, purchase_date)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, count(*) AS total_orders, cohort_size,
       active_customers / cohort_size AS retention
FROM purchases JOIN cohorts ON cohort_month = strftime(first_date, '%Y-%m')
GROUP BY cohort_month, months_since, cohort_size
