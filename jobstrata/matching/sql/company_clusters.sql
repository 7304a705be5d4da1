WITH RECURSIVE names AS (
    SELECT company, count(*) AS records, trim(regexp_replace(lower(company), '[^a-z0-9]+', ' ', 'g')) AS form
    FROM bronze_postings WHERE company <> '' GROUP BY company
), links AS (
    SELECT company, [form] AS key FROM names WHERE form <> ''
    UNION SELECT company, [source, board_token] FROM bronze_postings
    WHERE company <> '' AND board_token <> '' AND source <> 'arbeitnow'
), reached AS (
    SELECT company, company AS other FROM names
    UNION
    SELECT r.company, b.company FROM reached r JOIN links a ON a.company = r.other JOIN links b ON b.key = a.key
)
SELECT own.company, own.records, first(other ORDER BY peer.records DESC, other) AS canonical_name,
       count(*) AS cluster_size
FROM names own JOIN reached r ON r.company = own.company JOIN names peer ON peer.company = r.other
GROUP BY own.company, own.records
