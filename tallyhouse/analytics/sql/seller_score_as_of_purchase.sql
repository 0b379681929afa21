-- uses: unique_orders, unique_reviews
WITH sellers AS (
    SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE seller_id IS NOT NULL
), records AS (
    SELECT DISTINCT seller_id, review_answer_timestamp, count(*) OVER so_far AS reviews,
           avg(review_score) OVER so_far AS score
    FROM unique_reviews JOIN sellers USING (order_id)
    WHERE review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL
    WINDOW so_far AS (PARTITION BY seller_id ORDER BY review_answer_timestamp)
)
SELECT order_id, sellers.seller_id, order_purchase_timestamp, coalesce(reviews, 0) AS prior_reviews,
       score AS prior_avg_score
FROM unique_orders JOIN sellers USING (order_id)
ASOF LEFT JOIN records ON records.seller_id = sellers.seller_id AND order_purchase_timestamp > review_answer_timestamp
WHERE order_purchase_timestamp IS NOT NULL
