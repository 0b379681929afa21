SELECT *, count(*) OVER item AS copies
FROM raw_order_items
WINDOW item AS (PARTITION BY order_id, order_item_id)
QUALIFY row_number() OVER (item ORDER BY product_id, seller_id, price, freight_value, shipping_limit_date) = 1
