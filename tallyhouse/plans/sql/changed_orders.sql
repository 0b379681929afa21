-- The order export with every updated order replaced by its latest update.
-- uses: latest_updates
SELECT * FROM raw_orders ANTI JOIN latest_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, changed_at, exported_at) FROM latest_updates
