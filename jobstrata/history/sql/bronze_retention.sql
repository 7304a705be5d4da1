WITH marked AS (
    SELECT *, max(landing_date) OVER () - landing_date >= 30 AS expired,
           landing_date = max(landing_date) OVER (PARTITION BY source, source_job_id) AS is_last
    FROM bronze_postings
)
SELECT source, landing_date, count(*) AS records, expired,
       count(DISTINCT source_job_id) FILTER (expired AND is_last AND source_job_id <> '') AS postings_lost
FROM marked
GROUP BY source, landing_date, expired
