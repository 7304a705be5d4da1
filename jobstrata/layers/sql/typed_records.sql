-- The Bronze rows that have an id, typed.
SELECT source, board_token, source_job_id, company, title, location, coalesce(remote, false) AS is_remote,
       apply_url, description, landing_date,
       CASE WHEN regexp_full_match(posted_at,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
            THEN CASE WHEN regexp_matches(posted_at, '(Z|[+-]\d\d:\d\d)$')
                      THEN timezone('UTC',
                          try_cast(regexp_replace(posted_at, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ))
                      ELSE try_cast(posted_at AS TIMESTAMP) END END AS posted_at
FROM bronze_postings
WHERE source_job_id <> ''
