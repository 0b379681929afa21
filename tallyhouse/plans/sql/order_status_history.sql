WITH statuses AS (
    SELECT * FROM raw_order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT * FROM statuses
    WINDOW earlier AS (PARTITION BY order_id ORDER BY changed_at)
    QUALIFY row_number() OVER earlier = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER earlier
)
SELECT order_id, (row_number() OVER history)::INT AS version, order_status, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to, lead(changed_at) OVER history IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY order_id ORDER BY changed_at)
