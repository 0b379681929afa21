-- uses: landed_values
SELECT file_name, fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_status,
       times[4] AS order_purchase_timestamp, times[5] AS order_approved_at, times[6] AS order_delivered_carrier_date,
       times[7] AS order_delivered_customer_date, times[8] AS order_estimated_delivery_date
FROM landed_values WHERE source_table = 'raw_orders'
