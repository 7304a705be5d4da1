-- uses: feed_records
SELECT source, landing_date, board_token, count(*) AS records, count(DISTINCT source_job_id) AS postings,
       count(*) FILTER (is_remote) AS remote_records
FROM feed_records
GROUP BY ALL
