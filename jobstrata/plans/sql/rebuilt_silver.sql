-- uses: keyed_records
-- A Silver snapshot for every landing date, with the rows that its fact keeps marked.
WITH winners AS (
    SELECT snapshot_date, job_id, dedup_hash, title, is_remote
    FROM (SELECT DISTINCT landing_date AS snapshot_date FROM bronze_postings)
    JOIN keyed_records ON landing_date BETWEEN snapshot_date - 29 AND snapshot_date
    QUALIFY preference = min(preference) OVER (PARTITION BY snapshot_date, job_id)
)
SELECT *, job_id = min(job_id) OVER (PARTITION BY snapshot_date, dedup_hash) AS in_fact FROM winners
