-- uses: parsed_pages
WITH arrays AS (
    SELECT * EXCLUDE (payload, body),
           CASE WHEN source IN ('greenhouse', 'ashby') THEN json_extract(body, '$.jobs[*]')
                WHEN source = 'lever' THEN json_extract(body, '$[*]')
                WHEN source = 'arbeitnow' THEN json_extract(body, '$.data[*]') END AS postings
    FROM parsed_pages
), entries AS (
    SELECT * EXCLUDE (postings), unnest(postings) AS posting, unnest(range(len(postings)))::INTEGER AS position
    FROM arrays
), ids AS (
    SELECT *, json_extract(posting, CASE WHEN source = 'arbeitnow' THEN '$.slug' ELSE '$.id' END) AS id FROM entries
)
SELECT * EXCLUDE (id),
       CASE WHEN json_type(id) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN nullif(id ->> '$', '')
            WHEN json_type(id) = 'DOUBLE' THEN regexp_replace(id ->> '$', '\.0$', '') END AS source_job_id
FROM ids
