-- uses: landed_files
SELECT offered.upload_id, file_name,
       CASE WHEN held.upload_id IS NULL THEN 'ignored' WHEN held.upload_id = offered.upload_id THEN 'landed'
            ELSE 'skipped' END AS action,
       held.upload_id AS landed_upload_id, strlen(offered.content) AS size_bytes,
       (offered.content <> held.content) IS TRUE AS content_differs
FROM raw_uploads offered LEFT JOIN landed_files held USING (file_name)
