-- uses: order_products
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders FROM order_products)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders,
       a.product_orders AS orders_a, b.product_orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM order_products) / (a.product_orders * b.product_orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b HAVING count(*) >= 2
