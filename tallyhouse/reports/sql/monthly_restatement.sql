WITH both_facts AS (
    SELECT *, false AS is_after FROM (${fct_orders})
    UNION ALL SELECT *, true FROM (${fact_incremental_refresh})
)
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month,
       count(DISTINCT order_id) FILTER (NOT is_after) AS orders_before,
       count(DISTINCT order_id) FILTER (is_after) AS orders_after,
       coalesce(sum(round(total_item_value * 100)) FILTER (NOT is_after), 0)::BIGINT AS revenue_cents_before,
       coalesce(sum(round(total_item_value * 100)) FILTER (is_after), 0)::BIGINT AS revenue_cents_after,
       count(*) FILTER (is_on_time AND NOT is_after) AS on_time_items_before,
       count(*) FILTER (is_on_time AND is_after) AS on_time_items_after
FROM both_facts GROUP BY ALL
