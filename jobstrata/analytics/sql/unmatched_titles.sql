-- uses: latest_fact_rows, posting_role_bridge
SELECT trim(regexp_replace(lower(coalesce(title, '')), '[^a-z0-9]+', ' ', 'g')) AS title_key,
       count(*) AS postings, count(DISTINCT company) AS companies, min(title) AS example_title
FROM latest_fact_rows ANTI JOIN posting_role_bridge USING (snapshot_date, job_id)
GROUP BY ALL
