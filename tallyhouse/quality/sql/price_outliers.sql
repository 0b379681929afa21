-- uses: unique_items, unique_products
WITH prices AS (
    SELECT order_id, order_item_id, product_category_name, round(price * 100)::BIGINT AS price_cents
    FROM unique_items JOIN unique_products USING (product_id)
    WHERE price IS NOT NULL
), quartiles AS (
    SELECT product_category_name, list(price_cents ORDER BY price_cents)[(count(*) + 3) // 4] AS q1_cents,
           list(price_cents ORDER BY price_cents)[(3 * count(*) + 3) // 4] AS q3_cents
    FROM prices GROUP BY product_category_name
)
SELECT *, if(price_cents < q1_cents, 'low', 'high') AS side
FROM prices JOIN quartiles USING (product_category_name)
WHERE greatest(q1_cents - price_cents, price_cents - q3_cents) > 3 * (q3_cents - q1_cents)
