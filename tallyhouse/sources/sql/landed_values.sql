-- Every landed record with its fields read as each type; what cannot be read is null.
-- uses: landed_records
SELECT *,
       [if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS INT), NULL) FOR f IN fields] AS ints,
       [if(regexp_full_match(f, '[+-]?\d+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS bigints,
       [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(f AS DOUBLE), NULL)
        FOR f IN fields] AS doubles,
       [try_strptime(f, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) FOR f IN fields] AS times
FROM landed_records
