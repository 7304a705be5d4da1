-- uses: keyed_records
WITH jobs AS (
    SELECT job_id, source, arg_min(dedup_hash, preference) AS dedup_hash,
           min(landing_date) AS first_day, max(landing_date) AS last_day
    FROM keyed_records GROUP BY ALL
)
SELECT job.job_id, source, dedup_hash, job.first_day AS first_seen, earlier.job_id AS previous_job_id,
       (job.first_day - earlier.last_day)::INTEGER AS gap_days
FROM jobs job JOIN jobs earlier USING (source, dedup_hash)
WHERE gap_days BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY job.job_id ORDER BY earlier.last_day DESC, earlier.job_id) = 1
