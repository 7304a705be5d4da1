-- uses: fact_rows
SELECT md5(coalesce(company, '')) AS company_key, coalesce(company, '') AS company,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(DISTINCT job_id) AS postings_ever, count(DISTINCT source) AS sources,
       count(*) FILTER (snapshot_date = (SELECT max(snapshot_date) FROM fact_rows)) AS postings_now
FROM fact_rows
GROUP BY 1, 2
