SELECT * FROM silver_jobs WHERE is_active QUALIFY job_id = min(job_id) OVER (PARTITION BY snapshot_date, dedup_hash)
