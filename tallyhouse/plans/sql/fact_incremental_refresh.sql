-- uses: changed_orders
WITH raw_orders AS (SELECT * FROM changed_orders)
SELECT * FROM (${fct_orders})
