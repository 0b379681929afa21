-- The least row of every seller.
SELECT * FROM raw_sellers
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seller_zip_code_prefix, seller_city, seller_state) = 1
