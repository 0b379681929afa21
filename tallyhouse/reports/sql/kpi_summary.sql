-- uses: agg_monthly_orders, agg_delivery_performance
SELECT coalesce(sum(total_orders), 0)::BIGINT AS total_orders, coalesce(sum(total_revenue), 0) AS total_revenue,
       avg(avg_order_item_value) AS avg_item_value,
       (SELECT avg(d.avg_delivery_days) FROM agg_delivery_performance d) AS avg_delivery_days,
       (SELECT 100 * avg(d.on_time_rate) FROM agg_delivery_performance d) AS on_time_rate_pct
FROM agg_monthly_orders
