-- uses: unique_payments
WITH paid AS (
    SELECT *, sum(coalesce(round(payment_value * 100), 0)) OVER (PARTITION BY order_id) AS value_cents
    FROM unique_payments
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC NULLS LAST, payment_sequential) = 1
), deciles AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY value_cents) - 1) // count(*) OVER ())::INT AS value_decile FROM paid
)
SELECT value_decile, payment_type, count(*) AS total_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY value_decile) AS order_share,
       avg(value_cents) AS avg_value_cents, avg(payment_installments) AS avg_installments
FROM deciles GROUP BY value_decile, payment_type
