-- uses: landed_records
WITH last_runs AS (
    SELECT *, hour(timezone('UTC', fetched_at)) // 12 AS run
    FROM landed_records
    QUALIFY run = max(run) OVER (PARTITION BY source, landing_date)
)
SELECT source, landing_date, board_token, count(*) AS records, count(DISTINCT source_job_id) AS postings
FROM last_runs
GROUP BY ALL
