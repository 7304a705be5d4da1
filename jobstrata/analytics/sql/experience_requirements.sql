-- uses: fact_rows, posting_role_bridge
-- The second alternative consumes a run of digits and full stops, so that no requirement starts inside one.
WITH asked AS (
    SELECT snapshot_date, job_id, list_max(
        regexp_extract_all(lower(description), '([0-9]{1,2})(?:\+|-[0-9]{1,2})? year|[0-9.]+', 1)::INTEGER[]) AS years
    FROM fact_rows
), counts AS (
    SELECT snapshot_date, role, years, count(*) AS postings, count(years) AS stated
    FROM asked JOIN posting_role_bridge USING (snapshot_date, job_id)
    GROUP BY ALL
)
SELECT snapshot_date, role, years, postings,
       CASE WHEN years IS NOT NULL THEN sum(stated) OVER (market ORDER BY years) / sum(stated) OVER market END AS open_share
FROM counts
WINDOW market AS (PARTITION BY snapshot_date, role)
