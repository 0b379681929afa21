-- The fields of every record after a header, for files in which quotes occur only in quoted fields.
-- uses: landed_files
SELECT file_name, source_table,
       [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS fields
FROM (
    SELECT file_name, source_table, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM landed_files
)
