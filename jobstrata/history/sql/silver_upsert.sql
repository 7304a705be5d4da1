-- uses: keyed_records
WITH target AS (
    SELECT * REPLACE (timezone('UTC', posted_at) AS posted_at, timezone('UTC', first_seen_at) AS first_seen_at,
                      timezone('UTC', last_seen_at) AS last_seen_at)
    FROM silver_jobs WHERE snapshot_date = (SELECT max(snapshot_date) FROM silver_jobs)
), changes AS (
    SELECT *, min(landing_date) OVER job AS first_landed, max(landing_date) OVER job AS last_landed,
           max(landing_date) OVER () AS newest
    FROM keyed_records
    WHERE landing_date > (SELECT max(snapshot_date) FROM silver_jobs)
    WINDOW job AS (PARTITION BY job_id)
    QUALIFY preference = min(preference) OVER job
)
SELECT job_id, if(t.source IS NULL, 'inserted', 'updated') AS action, c.source, c.source_job_id, c.company, c.title,
       c.location, c.is_remote, c.posted_at, c.dedup_hash,
       coalesce(t.first_seen_at, first_landed + INTERVAL 6 HOUR) AS first_seen_at,
       last_landed + INTERVAL 6 HOUR AS last_seen_at, last_landed = newest AS is_active
FROM changes c LEFT JOIN target t USING (job_id)
UNION ALL
SELECT job_id, 'absent', source, source_job_id, company, title, location, is_remote, posted_at, dedup_hash,
       first_seen_at, last_seen_at, false
FROM target ANTI JOIN changes USING (job_id)
