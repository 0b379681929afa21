-- The monthly figures of the fact that all landed files give.
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, count(DISTINCT order_id) AS total_orders,
       count(*) AS total_order_items, sum(total_item_value) AS total_revenue, avg(review_score) AS avg_review_score,
       count(*) FILTER (is_on_time) / nullif(total_orders, 0) AS on_time_rate,
       count(*) - count(product_category_name_english) AS no_category_rows,
       count(*) - count(customer_state) AS no_customer_state_rows,
       count(*) - count(seller_state) AS no_seller_state_rows, count(*) - count(payment_type) AS no_payment_rows
FROM (
    SELECT DISTINCT ON (order_id, order_item_id) * FROM (${transform_landed_csv})
    ORDER BY order_purchase_timestamp, product_id, seller_id, price, freight_value, COLUMNS(*)
)
GROUP BY year_month
