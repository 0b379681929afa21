-- uses: order_products, product_pairs
WITH RECURSIVE links (product_id, partner) AS (
    SELECT product_a, product_b FROM product_pairs UNION ALL SELECT product_b, product_a FROM product_pairs
), families (product_id, family_id) USING KEY (product_id) AS (
    SELECT DISTINCT product_id, product_id FROM order_products
    UNION ALL
    SELECT partner, min(changed.family_id)
    FROM families changed JOIN links USING (product_id) JOIN recurring.families known ON known.product_id = partner
    WHERE changed.family_id < known.family_id GROUP BY partner
)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, count(partner) AS linked_products
FROM families LEFT JOIN links USING (product_id) GROUP BY product_id, family_id
