-- uses: unique_items
WITH products AS (
    SELECT product_id, sum(coalesce(round(price * 100), 0))::BIGINT AS revenue_cents
    FROM unique_items WHERE product_id IS NOT NULL GROUP BY product_id HAVING revenue_cents > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(revenue_cents) OVER ranking AS so_far,
           sum(revenue_cents) OVER () AS total
    FROM products WINDOW ranking AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT product_id, revenue_cents, revenue_rank, so_far / total AS cumulative_share,
       CASE WHEN (so_far - revenue_cents) * 100 < total * 80 THEN 'A'
            WHEN (so_far - revenue_cents) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
