-- uses: agg_monthly_orders
WITH months AS (SELECT *, order_purchase_year * 12 + order_purchase_month AS n FROM agg_monthly_orders)
SELECT m.year_month, m.total_orders, m.total_revenue,
       m.total_orders / nullif(p.total_orders, 0) - 1 AS orders_mom,
       if(round(p.total_revenue * 100) <> 0, m.total_revenue / p.total_revenue - 1, NULL) AS revenue_mom,
       m.total_orders / nullif(y.total_orders, 0) - 1 AS orders_yoy,
       if(round(y.total_revenue * 100) <> 0, m.total_revenue / y.total_revenue - 1, NULL) AS revenue_yoy,
       sum(coalesce(m.total_revenue, 0)) OVER (ORDER BY m.n) AS cumulative_revenue
FROM months m LEFT JOIN months p ON p.n = m.n - 1 LEFT JOIN months y ON y.n = m.n - 12
