-- uses: fact_rows
SELECT snapshot_date, trim(regexp_replace(lower(coalesce(location, '')), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS location_key,
       count(*) AS postings, count(*) FILTER (is_remote) AS remote_postings, count(DISTINCT company) AS companies
FROM fact_rows
GROUP BY ALL
