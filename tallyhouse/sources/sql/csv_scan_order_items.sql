-- uses: landed_values
SELECT file_name, fields[1] AS order_id, ints[2] AS order_item_id, fields[3] AS product_id, fields[4] AS seller_id,
       times[5] AS shipping_limit_date, doubles[6] AS price, doubles[7] AS freight_value,
       doubles[6] + doubles[7] AS total_item_value
FROM landed_values WHERE source_table = 'raw_order_items'
