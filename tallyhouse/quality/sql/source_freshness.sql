-- uses: landed_files, declared_columns
WITH arrivals AS (
    SELECT source_table, uploaded_at::DATE AS day FROM landed_files SEMI JOIN declared_columns USING (source_table)
), gaps AS (
    SELECT *, day - (SELECT max(day) FROM arrivals WHERE source_table = later.source_table AND day < later.day) AS gap
    FROM arrivals later
)
SELECT source_table, count(day) AS files, count(DISTINCT day) AS arrival_days, min(day) AS first_arrival,
       max(day) AS last_arrival, max(gap)::INT AS longest_gap_days,
       ((SELECT max(day) FROM arrivals) - max(day))::INT AS days_behind,
       coalesce((SELECT max(day) FROM arrivals) - max(day) > 30, true)
           AND source_table != 'category_translation' AS is_stale
FROM (SELECT DISTINCT source_table FROM declared_columns) LEFT JOIN gaps USING (source_table) GROUP BY source_table
