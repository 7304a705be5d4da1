-- uses: fact_rows, built_in_roles
SELECT role, count(DISTINCT job_id) AS job_count, snapshot_date
FROM fact_rows JOIN built_in_roles ON contains(lower(title), pattern)
GROUP BY ALL
