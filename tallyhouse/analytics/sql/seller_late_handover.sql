-- uses: unique_orders, unique_items
SELECT seller_id, count(*) AS shipped_items, count(*) FILTER (missed) AS missed_items,
       missed_items / shipped_items AS missed_share,
       avg(date_diff('second', shipping_limit_date, order_delivered_carrier_date) / 86400) FILTER (missed)
           AS avg_days_over,
       count(*) FILTER (missed AND order_delivered_customer_date > order_estimated_delivery_date)
           AS missed_and_late_items
FROM (
    SELECT *, order_delivered_carrier_date > shipping_limit_date AS missed
    FROM unique_items JOIN unique_orders USING (order_id)
)
WHERE seller_id IS NOT NULL AND missed IS NOT NULL GROUP BY seller_id
