WITH sightings AS (SELECT DISTINCT source, source_job_id, landing_date FROM bronze_postings WHERE source_job_id <> ''),
runs AS (SELECT DISTINCT source, landing_date AS run FROM sightings),
postings AS (
    SELECT source, source_job_id, min(landing_date) AS first_seen, max(landing_date) AS last_seen, count(*) AS runs_seen
    FROM sightings GROUP BY ALL
)
SELECT source, source_job_id, first_seen, last_seen, runs_seen,
       count(*) FILTER (run BETWEEN first_seen AND last_seen) - runs_seen AS runs_missed,
       min(run) FILTER (run > last_seen) AS closed_on,
       (coalesce(closed_on, last_seen) - first_seen)::INTEGER AS days_open
FROM postings JOIN runs USING (source)
GROUP BY source, source_job_id, first_seen, last_seen, runs_seen
