-- uses: intact_originals
SELECT source, source_job_id, landing_date, posting
FROM intact_originals
WHERE source_job_id <> ''
QUALIFY row_number() OVER (PARTITION BY source, source_job_id ORDER BY landing_date DESC, raw_json) = 1
