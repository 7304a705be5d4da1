-- uses: keyed_records
SELECT job_id, source, source_job_id, company, title, location, is_remote, posted_at, dedup_hash,
       min(landing_date) OVER job AS first_landed, max(landing_date) OVER job AS last_landed
FROM keyed_records
WINDOW job AS (PARTITION BY job_id)
QUALIFY preference = 1
