-- uses: keyed_records
SELECT job_id, source, source_job_id, board_token, company, title, location, is_remote, apply_url, posted_at,
       dedup_hash, snapshot_date + INTERVAL 6 HOUR AS first_seen_at, snapshot_date + INTERVAL 6 HOUR AS last_seen_at,
       true AS is_active, description, snapshot_date
FROM (SELECT *, (SELECT max(landing_date) FROM bronze_postings) AS snapshot_date FROM keyed_records)
WHERE preference = 1
