-- The measures of the dimensions, for each of their groupings.
-- uses: stg_orders
SELECT product_category_name_english, product_category_name, customer_state, customer_city,
       seller_id, seller_state, seller_city,
       count(DISTINCT customer_unique_id) AS unique_customers, count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items, sum(price) AS prices, sum(total_item_value) AS item_values,
       mean(price) AS avg_item_price, mean(total_item_value) AS avg_order_item_value,
       mean(review_score) AS avg_review_score, mean(delivery_days) AS avg_delivery_days
FROM stg_orders
GROUP BY GROUPING SETS ((product_category_name_english, product_category_name), (customer_state, customer_city),
                        (seller_id, seller_state, seller_city))
