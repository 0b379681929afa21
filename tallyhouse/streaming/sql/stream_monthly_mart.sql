-- uses: agg_monthly_orders
SELECT * FROM agg_monthly_orders
