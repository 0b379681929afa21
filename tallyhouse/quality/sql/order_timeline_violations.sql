SELECT order_id, rule, count(*) AS failing_rows
FROM (
    SELECT order_id, order_purchase_timestamp IS NULL AS no_purchase_time,
           order_delivered_carrier_date < order_approved_at AS shipped_before_approval,
           order_delivered_customer_date < order_purchase_timestamp AS delivered_before_purchase,
           order_delivered_customer_date < order_delivered_carrier_date AS delivered_before_shipping,
           order_status = 'delivered' AND order_delivered_customer_date IS NULL AS delivered_without_date
    FROM raw_orders
) UNPIVOT (is_broken FOR rule IN (COLUMNS(* EXCLUDE (order_id))))
WHERE is_broken GROUP BY ALL
