-- uses: unique_orders, unique_payments
SELECT year_month, payment_type, payments, total_orders, paid_cents,
       paid_cents / nullif(sum(paid_cents) OVER (PARTITION BY year_month), 0) AS value_share, avg_installments
FROM (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, payment_type, count(*) AS payments,
           count(DISTINCT order_id) AS total_orders, sum(coalesce(round(payment_value * 100), 0))::BIGINT AS paid_cents,
           avg(payment_installments) AS avg_installments
    FROM unique_payments JOIN unique_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
