-- uses: latest_originals
WITH components AS (
    SELECT source_job_id, posting, unnest(parts) AS part, unnest(range(len(parts)))::INTEGER AS position
    FROM (SELECT *, json_extract(posting, '$.compensation.components[*]') AS parts FROM latest_originals)
    WHERE source = 'ashby'
), salaries AS (
    SELECT source_job_id, position,
           CASE WHEN json_type(posting, '$.title') = 'VARCHAR' THEN posting ->> '$.title' END AS title,
           CASE WHEN json_type(part, '$.currency') = 'VARCHAR' THEN part ->> '$.currency' END AS currency,
           CASE part ->> '$.interval' WHEN 'year' THEN 1 WHEN 'month' THEN 12 WHEN 'hour' THEN 2080 END AS per_year,
           try_cast(json_extract(part, '$.min')::VARCHAR AS DOUBLE) AS low,
           try_cast(json_extract(part, '$.max')::VARCHAR AS DOUBLE) AS high
    FROM components
    WHERE (part ->> '$.kind') = 'salary'
)
SELECT source_job_id, position, title, currency,
       (currency <> '' AND per_year > 0 AND 0 < low AND low <= high) IS TRUE AS valid,
       CASE WHEN valid THEN low * per_year END AS yearly_min, CASE WHEN valid THEN high * per_year END AS yearly_max
FROM salaries
