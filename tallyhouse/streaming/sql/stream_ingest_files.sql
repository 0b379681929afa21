-- uses: landed_files, landed_values, declared_columns
WITH files AS (
    SELECT source_table, count(*) AS files, max(uploaded_at) AS last_uploaded_at
    FROM landed_files SEMI JOIN declared_columns USING (source_table) GROUP BY source_table
), cells AS (
    SELECT source_table, count(*) FILTER (position = 1) AS stored_rows,
           count(*) FILTER (CASE declared_type WHEN 'int' THEN ints[position] IS NULL
                                               WHEN 'double' THEN doubles[position] IS NULL
                                               WHEN 'timestamp' THEN times[position] IS NULL
                                               ELSE fields[position] IS NULL END) AS null_cells
    FROM landed_values JOIN declared_columns USING (source_table) GROUP BY source_table
)
SELECT source_table, files.files, coalesce(stored_rows, 0) AS stored_rows, coalesce(null_cells, 0) AS null_cells,
       last_uploaded_at
FROM files LEFT JOIN cells USING (source_table)
