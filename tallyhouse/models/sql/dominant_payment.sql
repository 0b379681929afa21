SELECT order_id, payment_sequential, payment_type, payment_value,
       count(*) OVER (PARTITION BY order_id) AS payment_rows,
       sum(payment_value) OVER (PARTITION BY order_id) AS total_paid
FROM raw_payments
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY payment_value DESC NULLS LAST, payment_sequential, payment_type) = 1
