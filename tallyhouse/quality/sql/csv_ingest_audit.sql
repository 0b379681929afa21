-- uses: landed_files, landed_values, declared_columns
WITH tables AS (
    SELECT source_table, list(declared_type ORDER BY position) AS types FROM declared_columns GROUP BY ALL
), outcomes AS (
    SELECT file_name, CASE
        WHEN len(fields) <> len(types) THEN 'wrong_width'
        WHEN list_bool_or([fields[i] IS NOT NULL AND CASE types[i] WHEN 'int' THEN ints[i] IS NULL
                                                                   WHEN 'double' THEN doubles[i] IS NULL
                                                                   WHEN 'timestamp' THEN times[i] IS NULL END
                           FOR i IN range(1, len(types) + 1)]) THEN 'unreadable'
        ELSE 'clean' END AS outcome
    FROM landed_values JOIN tables USING (source_table)
)
SELECT file_name, source_table, count(outcome) AS records, count(*) FILTER (outcome = 'wrong_width') AS wrong_width,
       count(*) FILTER (outcome = 'unreadable') AS unreadable, count(*) FILTER (outcome = 'clean') AS clean
FROM landed_files JOIN tables USING (source_table) LEFT JOIN outcomes USING (file_name)
GROUP BY ALL
