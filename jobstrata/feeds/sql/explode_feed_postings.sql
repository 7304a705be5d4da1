-- uses: feed_entries
SELECT fetch_id, page, position, source, token, source_job_id FROM feed_entries
