-- uses: select_boards, board_sightings
WITH registered AS (
    SELECT DISTINCT source, if(source = 'arbeitnow', source, token) AS board_token, true AS listed FROM select_boards
), landed AS (
    SELECT source, board_token, max(landing_date) AS last_landed, count(DISTINCT source_job_id) AS ids
    FROM board_sightings GROUP BY ALL
)
SELECT source, board_token, last_landed, coalesce(ids, 0) AS postings,
       CASE WHEN listed IS NULL THEN 'unregistered' WHEN last_landed IS NULL THEN 'never_landed'
            WHEN last_landed = max(last_landed) OVER () THEN 'current' ELSE 'stale' END AS status
FROM registered FULL JOIN landed USING (source, board_token)
