-- uses: fct_orders
SELECT grouping(year_month, customer_state, product_category_name_english)::INT AS rolled_up,
       year_month, customer_state, product_category_name_english,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
       count(*) AS total_order_items, sum(total_item_value) AS total_revenue
FROM (SELECT *, strftime(order_purchase_date, '%Y-%m') AS year_month FROM fct_orders)
GROUP BY CUBE (year_month, customer_state, product_category_name_english)
HAVING count(*) > 0
