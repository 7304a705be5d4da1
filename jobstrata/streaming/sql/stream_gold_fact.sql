SELECT snapshot_date, dedup_hash, job_id, source, company, title, location, is_remote, count(*) OVER job AS listings
FROM silver_jobs
WHERE is_active
WINDOW job AS (PARTITION BY snapshot_date, dedup_hash)
QUALIFY job_id = min(job_id) OVER job
