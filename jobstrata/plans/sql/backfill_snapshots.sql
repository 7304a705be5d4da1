-- uses: rebuilt_silver, built_in_roles
WITH sizes AS (
    SELECT snapshot_date, count(*) AS silver_rows, count(*) FILTER (in_fact) AS fact_rows
    FROM rebuilt_silver GROUP BY ALL
)
SELECT snapshot_date, role, count(DISTINCT job_id) AS job_count, silver_rows, fact_rows
FROM rebuilt_silver JOIN built_in_roles ON contains(lower(title), pattern) JOIN sizes USING (snapshot_date)
WHERE in_fact
GROUP BY ALL
