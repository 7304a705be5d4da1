-- uses: fact_rows
SELECT job_id, dedup_hash, md5(coalesce(company, '')) AS company_key,
       timezone('UTC', coalesce(posted_at, first_seen_at))::DATE AS posted_date_key,
       timezone('UTC', first_seen_at)::DATE AS first_seen_date_key,
       source, board_token, company, title, lower(title) AS title_lower, location, is_remote, apply_url,
       timezone('UTC', posted_at) AS posted_at, timezone('UTC', first_seen_at) AS first_seen_at,
       timezone('UTC', last_seen_at) AS last_seen_at, 1 AS posting_count, snapshot_date
FROM fact_rows
