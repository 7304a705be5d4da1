-- uses: posting_role_bridge
WITH grid AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT snapshot_date) FROM silver_jobs)) AS snapshot_date, role
    FROM role_patterns
), history AS (
    SELECT snapshot_date, role, count(job_id) AS job_count
    FROM grid LEFT JOIN posting_role_bridge USING (snapshot_date, role) GROUP BY ALL
)
SELECT *, job_count - lag(job_count) OVER timeline AS delta,
       delta / nullif(lag(job_count) OVER timeline, 0) AS growth,
       (rank() OVER (PARTITION BY snapshot_date ORDER BY job_count DESC))::INTEGER AS demand_rank
FROM history
WINDOW timeline AS (PARTITION BY role ORDER BY snapshot_date)
