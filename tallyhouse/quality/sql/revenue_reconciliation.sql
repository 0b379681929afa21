-- uses: stg_orders, fct_orders
WITH amounts AS (
    SELECT *, coalesce(round(total_item_value * 100), 0)::BIGINT AS cents,
           if(order_item_key IS NULL, 0, cents) AS fact
    FROM (SELECT * FROM stg_orders UNION ALL BY NAME SELECT * FROM fct_orders)
)
SELECT strftime(order_purchase_date, '%Y-%m') AS year_month, sum(cents - fact)::BIGINT AS staging_cents,
       sum(cents - 2 * fact)::BIGINT AS duplicate_cents, sum(fact)::BIGINT AS fact_cents,
       sum(if(product_category_name_english IS NULL, 0, fact))::BIGINT AS category_mart_cents,
       sum(if(product_category_name_english IS NULL, fact, 0))::BIGINT AS uncategorized_cents,
       sum(if(customer_state IS NULL OR delivery_days IS NULL, 0, fact))::BIGINT AS delivery_mart_cents,
       sum(if(order_status = 'canceled', fact, 0))::BIGINT AS canceled_cents
FROM amounts GROUP BY ALL
