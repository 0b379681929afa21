-- uses: latest_updates
SELECT order_id, update_id, changed_at, order_status,
       (coalesce(order_delivered_customer_date, changed_at) > order_estimated_delivery_date) IS TRUE AS is_overdue,
       updates, first_changed_at
FROM latest_updates
JOIN (
    SELECT order_id, count(DISTINCT update_id) AS updates, min(changed_at) AS first_changed_at
    FROM raw_order_updates GROUP BY order_id
) USING (order_id)
