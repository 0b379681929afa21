-- Every dated order that has a known customer.
-- uses: unique_orders, unique_customers
SELECT *, order_purchase_timestamp::DATE AS purchase_date,
       date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400 AS delivery_days
FROM unique_orders JOIN unique_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
