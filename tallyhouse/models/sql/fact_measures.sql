-- The measures of the marts, for each of their groupings.
-- uses: fct_orders
SELECT order_purchase_year, order_purchase_month, product_category_name_english, delivered_state, payment_type,
       count(DISTINCT order_id) AS total_orders, count(*) AS total_order_items,
       count(*) FILTER (is_on_time) AS on_time_deliveries, on_time_deliveries / nullif(total_orders, 0) AS on_time_rate,
       sum(total_item_value) AS total_revenue, sum(payment_value) AS total_payment_value,
       mean(total_item_value) AS avg_order_item_value, mean(payment_value) AS avg_payment_value,
       mean(review_score) AS avg_review_score, mean(delivery_days) AS avg_delivery_days,
       mean(estimated_delivery_days) AS avg_estimated_delivery_days,
       mean(delivery_days - estimated_delivery_days) AS avg_delay_days
FROM (SELECT *, if(delivery_days IS NOT NULL, customer_state, NULL) AS delivered_state FROM fct_orders)
GROUP BY GROUPING SETS ((order_purchase_year, order_purchase_month), product_category_name_english, delivered_state,
                        payment_type)
