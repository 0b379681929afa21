-- uses: unique_items, unique_products
WITH sales AS (
    SELECT product_category_name, seller_id, count(DISTINCT order_id) AS total_orders,
           sum(coalesce(round(price * 100), 0))::BIGINT AS revenue_cents
    FROM unique_items JOIN unique_products USING (product_id)
    WHERE seller_id IS NOT NULL AND product_category_name IS NOT NULL GROUP BY ALL
)
SELECT product_category_name, seller_id,
       (row_number() OVER (category ORDER BY revenue_cents DESC, seller_id))::INT AS seller_rank,
       total_orders, revenue_cents, revenue_cents / nullif(sum(revenue_cents) OVER category, 0) AS category_share
FROM sales
WINDOW category AS (PARTITION BY product_category_name)
QUALIFY seller_rank <= 10
