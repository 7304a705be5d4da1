-- uses: select_boards, built_in_roles
WITH fact AS (
    SELECT *
    FROM silver_jobs s
    WHERE is_active
      AND (snapshot_date < (SELECT max(snapshot_date) FROM silver_jobs)
           OR EXISTS (SELECT 1 FROM select_boards b
                      WHERE b.source = s.source AND (b.token = s.board_token OR b.source = 'arbeitnow')))
    QUALIFY job_id = min(job_id) OVER (PARTITION BY snapshot_date, dedup_hash)
)
SELECT snapshot_date, count(DISTINCT job_id) AS fact_rows, count(DISTINCT job_id || role) AS role_matches
FROM fact LEFT JOIN built_in_roles ON contains(lower(title), pattern)
GROUP BY ALL
