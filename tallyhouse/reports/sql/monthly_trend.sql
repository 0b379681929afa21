-- uses: agg_monthly_orders
SELECT (row_number() OVER (ORDER BY year_month))::INT AS position, year_month, total_orders, total_revenue, on_time_rate
FROM agg_monthly_orders ORDER BY position
