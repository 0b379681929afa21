-- What every order with items cost, in cents.
-- uses: unique_items
SELECT order_id, sum(coalesce(round(price * 100), 0) + coalesce(round(freight_value * 100), 0))::BIGINT AS due_cents
FROM unique_items GROUP BY order_id
