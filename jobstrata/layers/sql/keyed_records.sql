-- uses: typed_records
-- Typed records with their two hashes and their place in the order of preference among a posting's records.
SELECT *, sha256(source || '|' || source_job_id) AS job_id,
       upper(sha256(array_to_string(
           [trim(regexp_replace(lower(coalesce(text, '')), '[^a-z0-9]+', ' ', 'g'))
            FOR text IN [company, title, location]],
           '|'))) AS dedup_hash,
       row_number() OVER (PARTITION BY source, source_job_id ORDER BY posted_at DESC NULLS LAST, landing_date DESC,
                          board_token, company, title, location, is_remote, apply_url, description) AS preference
FROM typed_records
