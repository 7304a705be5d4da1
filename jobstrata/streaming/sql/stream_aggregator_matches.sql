-- uses: keyed_records
SELECT DISTINCT listed.job_id, dedup_hash, board.source AS other_source
FROM keyed_records listed JOIN keyed_records board USING (dedup_hash)
WHERE listed.source = 'arbeitnow' AND board.source <> 'arbeitnow' AND abs(listed.landing_date - board.landing_date) <= 3
