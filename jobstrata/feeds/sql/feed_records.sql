-- uses: feed_entries, feed_posted_times
-- The fields of the Bronze records that decide how many postings and jobs there are.
WITH paths (source, title_path, location_path) AS (
    VALUES ('greenhouse', '$.title', '$.location.name'), ('lever', '$.text', '$.categories.location'),
           ('ashby', '$.title', '$.location'), ('arbeitnow', '$.title', '$.location')
), texts AS (
    SELECT *, if(source = 'arbeitnow', source, token) AS board_token,
           CASE WHEN json_type(posting, title_path) = 'VARCHAR' THEN posting ->> title_path ELSE '' END AS title,
           CASE WHEN json_type(posting, location_path) = 'VARCHAR' THEN posting ->> location_path END AS location,
           CASE WHEN source IN ('greenhouse', 'arbeitnow') AND json_type(posting, '$.company_name') = 'VARCHAR'
                THEN nullif(posting ->> '$.company_name', '') END AS named_company
    FROM feed_entries JOIN paths USING (source) JOIN feed_posted_times USING (fetch_id, page, position, source)
)
SELECT fetch_id, fetched_at, landing_date, source, board_token, source_job_id,
       coalesce(named_company, CASE WHEN source <> 'arbeitnow' THEN nullif(company, '') END, board_token) AS company,
       title, location, posted_at,
       coalesce(CASE source
           WHEN 'greenhouse' THEN location ILIKE '%remote%'
           WHEN 'lever' THEN lower(posting ->> '$.workplaceType') = 'remote' OR location ILIKE '%remote%'
               OR (json_type(posting, '$.categories.commitment') = 'VARCHAR'
                   AND (posting ->> '$.categories.commitment') ILIKE '%remote%')
           WHEN 'ashby' THEN json_extract(posting, '$.isRemote')::VARCHAR = 'true'
           ELSE json_extract(posting, '$.remote')::VARCHAR = 'true' END, false) AS is_remote
FROM texts
