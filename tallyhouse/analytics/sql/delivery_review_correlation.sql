-- uses: customer_orders, review_score_per_order
SELECT customer_state, count(*) AS total_orders, avg(delivery_days) AS avg_delivery_days,
       avg(review_score) AS avg_review_score,
       if(count(DISTINCT delivery_days) > 1 AND count(DISTINCT review_score) > 1,
          corr(review_score, delivery_days), NULL) AS correlation,
       if(count(DISTINCT delivery_days) > 1, regr_slope(review_score, delivery_days), NULL) AS score_per_day
FROM customer_orders JOIN review_score_per_order USING (order_id)
WHERE customer_state IS NOT NULL AND delivery_days IS NOT NULL AND review_score IS NOT NULL
GROUP BY customer_state
