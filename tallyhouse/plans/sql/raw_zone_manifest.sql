-- uses: landed_files
SELECT file_name, strlen(content) AS size_bytes, sha256(content) AS sha256, count(*) OVER same AS copies,
       nullif(min(file_name) OVER same, file_name) AS duplicate_of
FROM landed_files WINDOW same AS (PARTITION BY content)
