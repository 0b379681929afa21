-- The first upload of every CSV file name.
SELECT * FROM raw_uploads
WHERE ends_with(file_name, '.csv')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at, upload_id) = 1
