WITH days AS (
    SELECT source, source_job_id, landing_date, count(*) AS records,
           landing_date - lag(landing_date) OVER (PARTITION BY source, source_job_id ORDER BY landing_date) AS gap
    FROM bronze_postings WHERE source_job_id <> ''
    GROUP BY source, source_job_id, landing_date
), spells AS (
    SELECT *, max(CASE WHEN gap IS NULL OR gap > 7 THEN landing_date END)
              OVER (PARTITION BY source, source_job_id ORDER BY landing_date) AS spell_start
    FROM days
)
SELECT source, source_job_id, spell_start, max(landing_date) AS spell_end, sum(records)::BIGINT AS sightings
FROM spells
GROUP BY ALL
