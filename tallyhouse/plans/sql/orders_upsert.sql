-- uses: unique_orders, latest_updates
SELECT *, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS changed_at, 'untouched' AS action
FROM unique_orders ANTI JOIN latest_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (exported_at), if(order_id IN (SELECT order_id FROM unique_orders), 'updated', 'inserted') AS action
FROM latest_updates
