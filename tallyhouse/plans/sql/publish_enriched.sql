-- uses: orders_enriched
SELECT * FROM orders_enriched
