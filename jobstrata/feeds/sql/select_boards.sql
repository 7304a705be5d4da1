WITH entries AS (
    SELECT pos, lower(regexp_replace(source, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS source,
           coalesce(token, '') AS token, company
    FROM boards
)
SELECT *, url_encode(token) AS encoded_token
FROM entries
WHERE source IN ('greenhouse', 'lever', 'ashby')
   OR pos = (SELECT min(pos) FROM entries WHERE source = 'arbeitnow')
