-- uses: fct_orders
SELECT customer_state, product_category_name_english, count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items, sum(total_item_value) AS total_revenue, avg(delivery_days) AS avg_delivery_days
FROM fct_orders WHERE order_purchase_date BETWEEN '2017-11-15' AND '2018-01-15' GROUP BY ALL
