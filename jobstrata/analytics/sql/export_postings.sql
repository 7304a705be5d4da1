-- uses: latest_fact_rows
SELECT job_id, nullif(source, '') AS source, nullif(company, '') AS company, nullif(title, '') AS title,
       nullif(location, '') AS location, is_remote, nullif(apply_url, '') AS apply_url,
       timezone('UTC', posted_at) AS posted_at
FROM latest_fact_rows
