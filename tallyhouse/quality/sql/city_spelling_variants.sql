SELECT *, count(*) OVER (PARTITION BY customer_state, city_key) AS spellings,
       first(customer_city) OVER (
           PARTITION BY customer_state, city_key ORDER BY customers DESC, customer_city) AS preferred_city
FROM (
    SELECT customer_state, customer_city,
           trim(regexp_replace(lower(strip_accents(customer_city)), '[ \t\r\n-]+', ' ', 'g'), ' ') AS city_key,
           count(DISTINCT customer_id) AS customers
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND customer_state IS NOT NULL AND customer_city IS NOT NULL
    GROUP BY ALL
)
