WITH matched AS (
    SELECT source, source_job_id, role, landing_date - unnest(range(7))::INTEGER AS window_start
    FROM bronze_postings JOIN role_patterns ON contains(lower(title), pattern)
    WHERE source_job_id <> ''
)
SELECT window_start, window_start + 7 AS window_end, role, count(DISTINCT (source, source_job_id)) AS postings
FROM matched
GROUP BY ALL
