WITH spelled AS (
    SELECT *, [trim(regexp_replace(lower(coalesce(text, '')), '[^\p{L}\p{Nd}+#]+', ' ', 'g'))
               FOR text IN [company, title, location]] AS variant
    FROM silver_jobs WHERE is_active
), compared AS (
    SELECT *, variant <> first(variant) OVER (PARTITION BY snapshot_date, dedup_hash ORDER BY job_id) AS differs
    FROM spelled
)
SELECT snapshot_date, dedup_hash, count(*) AS postings, count(DISTINCT variant) AS variants,
       min(job_id) AS kept_job_id, count(*) FILTER (differs) AS wrongly_dropped
FROM compared
GROUP BY ALL
HAVING variants > 1
