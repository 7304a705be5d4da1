-- uses: latest_fact_rows
SELECT source, count(*) AS postings, count(*) FILTER (is_remote) AS remote_postings,
       (2000 * remote_postings // postings + 1) // 2 / 10 AS remote_pct
FROM latest_fact_rows GROUP BY source ORDER BY postings DESC, source
