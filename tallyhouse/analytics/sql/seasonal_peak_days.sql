WITH first_dates AS (
    SELECT order_id, min(order_purchase_timestamp)::DATE AS purchase_date
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id
), calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS purchase_date
    FROM first_dates
), daily AS (
    SELECT purchase_date, count(order_id) AS total_orders,
           if(count(*) OVER earlier = 28, avg(count(order_id)) OVER earlier, NULL) AS baseline
    FROM calendar LEFT JOIN first_dates USING (purchase_date) GROUP BY purchase_date
    WINDOW earlier AS (ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, total_orders / nullif(baseline, 0) AS lift, (lift >= 2) IS TRUE AS is_peak FROM daily
