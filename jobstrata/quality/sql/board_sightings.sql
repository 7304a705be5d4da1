SELECT DISTINCT source, board_token, source_job_id, landing_date
FROM bronze_postings
WHERE source_job_id <> '' AND board_token IS NOT NULL
