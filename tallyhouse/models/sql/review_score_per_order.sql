SELECT order_id, count(*) AS review_rows, count(r.review_score) AS scored_rows, avg(r.review_score) AS review_score,
       min(r.review_score) AS lowest_score, max(r.review_score) AS highest_score
FROM raw_reviews r WHERE order_id IS NOT NULL GROUP BY order_id
