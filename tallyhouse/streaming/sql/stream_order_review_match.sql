WITH purchases AS (
    SELECT DISTINCT order_id, order_purchase_timestamp
    FROM raw_orders WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), reviews AS (
    SELECT DISTINCT review_id, order_id, review_score, review_answer_timestamp FROM raw_reviews
)
SELECT purchases.*, review_id, review_score, review_answer_timestamp,
       date_diff('second', order_purchase_timestamp, review_answer_timestamp) / 86400 AS days_to_review
FROM purchases LEFT JOIN reviews
    ON purchases.order_id = reviews.order_id
    AND review_answer_timestamp BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 30 DAY
