WITH parsed AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END::JSON AS record,
           record ->> 'posted_at' AS posted
    FROM bronze_lines
)
SELECT file_path, line_no,
       CASE WHEN record IS NULL THEN 'malformed'
            WHEN (record ->> 'source_job_id') <> '' THEN 'ok' ELSE 'missing_id' END AS status,
       try_cast(regexp_extract(file_path, '(?:^|/)date=(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS landing_date,
       record ->> 'source' AS source, record ->> 'board_token' AS board_token,
       record ->> 'source_job_id' AS source_job_id, record ->> 'company' AS company,
       record ->> 'title' AS title, record ->> 'location' AS location,
       CASE WHEN record IS NOT NULL
            THEN regexp_full_match(record ->> 'remote', '\s*(t|true|y|yes|1)\s*', 'i') IS TRUE END AS is_remote,
       record ->> 'apply_url' AS apply_url,
       CASE WHEN regexp_full_match(posted,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
            THEN CASE WHEN regexp_matches(posted, '(Z|[+-]\d\d:\d\d)$')
                      THEN timezone('UTC',
                          try_cast(regexp_replace(posted, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ))
                      ELSE try_cast(posted AS TIMESTAMP) END END AS posted_at,
       record ->> 'description' AS description
FROM parsed
