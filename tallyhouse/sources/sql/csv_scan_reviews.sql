-- uses: landed_values
SELECT file_name, fields[1] AS review_id, fields[2] AS order_id, ints[3] AS review_score,
       fields[4] AS review_comment_title, fields[5] AS review_comment_message, times[6] AS review_creation_date,
       times[7] AS review_answer_timestamp
FROM landed_values WHERE source_table = 'raw_reviews'
