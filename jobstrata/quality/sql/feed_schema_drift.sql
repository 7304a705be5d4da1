-- uses: intact_originals
WITH members AS (
    SELECT source, landing_date, unnest(json_keys(posting)) AS field, unnest(json_type(posting, '$.*')) AS kind
    FROM intact_originals
), totals AS (SELECT source, count(*) AS originals FROM intact_originals GROUP BY source)
SELECT source, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(landing_date) AS first_landed, max(landing_date) AS last_landed,
       count(*) / max(originals) AS share
FROM members JOIN totals USING (source)
GROUP BY 1, 2, 3
