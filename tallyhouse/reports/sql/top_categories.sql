-- uses: agg_category_performance
SELECT product_category_name_english, revenue_rank,
       (row_number() OVER (ORDER BY round(total_revenue * 100), product_category_name_english))::INT AS bar_position,
       total_orders, total_revenue, avg_review_score
FROM (
    SELECT *, (row_number() OVER (
        ORDER BY round(total_revenue * 100) DESC NULLS FIRST, product_category_name_english))::INT AS revenue_rank
    FROM agg_category_performance
)
WHERE revenue_rank <= 20
