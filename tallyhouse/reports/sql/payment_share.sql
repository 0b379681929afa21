-- uses: agg_payment_analysis
SELECT payment_type,
       (row_number() OVER (ORDER BY round(total_payment_value * 100) DESC NULLS FIRST, payment_type))::INT
           AS value_rank,
       total_orders, total_orders / nullif(sum(total_orders) OVER (), 0) AS order_share,
       avg_payment_value, avg_review_score
FROM agg_payment_analysis
