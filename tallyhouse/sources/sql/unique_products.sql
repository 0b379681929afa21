-- The category in the least row of every product.
SELECT product_id, min(product_category_name) AS product_category_name
FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id
