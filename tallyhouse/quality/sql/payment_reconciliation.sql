-- uses: order_costs, unique_payments
SELECT order_id, due_cents, paid_cents, paid_cents - due_cents AS difference_cents,
       CASE WHEN due_cents IS NULL THEN 'no_items' WHEN paid_cents IS NULL THEN 'unpaid'
            WHEN paid_cents = due_cents THEN 'balanced' WHEN paid_cents > due_cents THEN 'overpaid'
            ELSE 'underpaid' END AS status
FROM order_costs
FULL JOIN (
    SELECT order_id, sum(coalesce(round(payment_value * 100), 0))::BIGINT AS paid_cents
    FROM unique_payments GROUP BY order_id
) USING (order_id)
