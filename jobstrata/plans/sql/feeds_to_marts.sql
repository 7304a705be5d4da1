-- uses: landed_records, typed_records
WITH records AS (
    SELECT * FROM landed_records
    UNION ALL BY NAME SELECT * FROM typed_records ANTI JOIN landed_records USING (source, landing_date)
), silver AS (
    SELECT *, greatest((SELECT max(landing_date) FROM records), (SELECT max(landing_date) FROM bronze_postings))
              AS snapshot_date,
           [trim(regexp_replace(lower(coalesce(text, '')), '[^a-z0-9]+', ' ', 'g'))
            FOR text IN [company, title, location]]
              AS content
    FROM records
    WHERE landing_date >= snapshot_date - 29
    QUALIFY row_number() OVER (PARTITION BY source, source_job_id ORDER BY posted_at DESC NULLS LAST,
                               landing_date DESC, board_token, company, title, location, is_remote) = 1
), marked AS (
    SELECT *, row_number() OVER (PARTITION BY content ORDER BY sha256(source || '|' || source_job_id)) = 1 AS in_fact
    FROM silver
)
SELECT snapshot_date, source, count(*) AS silver_rows, count(*) FILTER (in_fact) AS postings,
       count(*) FILTER (in_fact AND is_remote) AS remote_postings
FROM marked
GROUP BY ALL
