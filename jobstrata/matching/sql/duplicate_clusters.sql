WITH RECURSIVE links AS (
    SELECT job_id, 'hash ' || dedup_hash AS key FROM silver_jobs
    UNION SELECT job_id, 'link ' || apply_url FROM silver_jobs WHERE apply_url <> ''
), reached AS (
    SELECT DISTINCT job_id, job_id AS other FROM links
    UNION
    SELECT r.job_id, b.job_id FROM reached r JOIN links a ON a.job_id = r.other JOIN links b ON b.key = a.key
)
SELECT r.job_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size, count(DISTINCT source) AS sources
FROM reached r JOIN (SELECT DISTINCT job_id, source FROM silver_jobs) s ON s.job_id = r.other
GROUP BY r.job_id
