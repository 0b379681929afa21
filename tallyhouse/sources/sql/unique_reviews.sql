-- The least row of every review of an order.
SELECT * FROM raw_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY review_id, order_id
    ORDER BY review_score, review_comment_title, review_comment_message, review_creation_date,
             review_answer_timestamp) = 1
