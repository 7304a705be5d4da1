-- uses: latest_originals
WITH paths (source, team, kind) AS (
    VALUES ('greenhouse', '$.departments[0].name', NULL), ('lever', '$.categories.team', '$.categories.commitment'),
           ('ashby', '$.department', '$.employmentType'), ('arbeitnow', '$.tags[0]', '$.job_types[0]')
)
SELECT source, source_job_id, landing_date,
       CASE WHEN json_type(posting, team) = 'VARCHAR' THEN nullif(posting ->> team, '') END AS department,
       CASE WHEN json_type(posting, kind) = 'VARCHAR' THEN nullif(posting ->> kind, '') END AS employment_type
FROM latest_originals LEFT JOIN paths USING (source)
