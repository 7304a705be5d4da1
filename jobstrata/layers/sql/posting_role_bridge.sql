-- uses: fact_rows
SELECT snapshot_date, job_id, role, count(DISTINCT pattern) AS patterns_matched, min(pattern) AS first_pattern
FROM fact_rows JOIN role_patterns ON contains(lower(title), pattern)
GROUP BY ALL
