-- uses: unique_orders, unique_items, unique_customers, unique_sellers
WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
    FROM raw_geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
), places AS (
    SELECT zip, radians(list(lat ORDER BY lat)[(count(*) + 1) // 2]) AS lat,
           radians(list(lng ORDER BY lng)[(count(*) + 1) // 2]) AS lng
    FROM points GROUP BY zip
), items AS (
    SELECT freight_value, date_diff('second', order_purchase_timestamp, order_delivered_customer_date) / 86400 AS taken,
           2 * 6371 * asin(sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2)) AS km
    FROM unique_items JOIN unique_orders USING (order_id)
    LEFT JOIN unique_sellers USING (seller_id) LEFT JOIN places a ON a.zip = seller_zip_code_prefix
    LEFT JOIN unique_customers USING (customer_id) LEFT JOIN places b ON b.zip = customer_zip_code_prefix
)
SELECT (floor(km / 250) * 250)::INT AS band_km, count(*) AS total_order_items, avg(km) AS avg_distance_km,
       avg(freight_value) AS avg_freight_value, avg(taken) AS avg_delivery_days
FROM items GROUP BY ALL
