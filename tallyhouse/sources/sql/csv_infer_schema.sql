-- uses: landed_files, landed_values, declared_columns
SELECT source_table, position, column_name,
       CASE count(fields[position])
           WHEN 0 THEN 'string'
           WHEN count(ints[position]) THEN 'int'
           WHEN count(bigints[position]) THEN 'bigint'
           WHEN count(doubles[position]) THEN 'double'
           WHEN count(times[position]) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type,
       declared_type, inferred_type <> declared_type AS differs
FROM declared_columns LEFT JOIN landed_values USING (source_table)
WHERE source_table <> 'raw_geolocation' AND source_table IN (SELECT source_table FROM landed_files)
GROUP BY source_table, position, column_name, declared_type
