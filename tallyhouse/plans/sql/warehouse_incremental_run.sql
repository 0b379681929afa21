-- Every run gives what a full build from the files up to its cut-off gives.
SELECT 1 AS run_number, * FROM (
    WITH raw_uploads AS (SELECT * FROM raw_uploads WHERE uploaded_at < '2018-01-01')
    SELECT * FROM (${landed_month_figures})
)
UNION ALL
SELECT 2 AS run_number, * FROM (
    WITH raw_uploads AS (SELECT * FROM raw_uploads WHERE uploaded_at < '2018-07-01')
    SELECT * FROM (${landed_month_figures})
)
UNION ALL
SELECT 3, * FROM (${landed_month_figures})
