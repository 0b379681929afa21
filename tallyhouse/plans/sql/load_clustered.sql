-- uses: orders_enriched
SELECT order_purchase_date, customer_state, count(*) AS row_count,
       count(DISTINCT product_category_name_english) AS categories, sum(total_item_value) AS total_item_value
FROM orders_enriched GROUP BY ALL
