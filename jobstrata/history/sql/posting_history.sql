-- uses: typed_records
WITH days AS (
    SELECT source, source_job_id, landing_date, title, location, is_remote
    FROM typed_records
    QUALIFY row_number() OVER (PARTITION BY source, source_job_id, landing_date ORDER BY title, location, is_remote) = 1
), starts AS (
    SELECT *, to_json((title, location, is_remote)) IS DISTINCT FROM
              lag(to_json((title, location, is_remote))) OVER (PARTITION BY source, source_job_id ORDER BY landing_date)
              AS is_start
    FROM days
), numbered AS (
    SELECT *, sum(is_start::INTEGER) OVER (PARTITION BY source, source_job_id ORDER BY landing_date)::INTEGER AS version
    FROM starts
)
SELECT source, source_job_id, version, title, location, is_remote, min(landing_date) AS valid_from,
       lead(min(landing_date)) OVER (PARTITION BY source, source_job_id ORDER BY version) AS valid_to,
       count(*) AS days_landed
FROM numbered
GROUP BY source, source_job_id, version, title, location, is_remote
