-- uses: latest_fact_rows
SELECT company, title, location, is_remote, apply_url
FROM latest_fact_rows WHERE contains(lower(title), 'data engineer') ORDER BY company NULLS LAST, job_id LIMIT 50
