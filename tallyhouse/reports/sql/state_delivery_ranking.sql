-- uses: agg_delivery_performance
SELECT customer_state,
       (row_number() OVER (ORDER BY on_time_rate DESC NULLS LAST, customer_state))::INT AS on_time_rank,
       (row_number() OVER (ORDER BY total_orders DESC, customer_state))::INT AS volume_rank,
       total_orders, on_time_rate, avg_delivery_days, avg_review_score
FROM agg_delivery_performance
