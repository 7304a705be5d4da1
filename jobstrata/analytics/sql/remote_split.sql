-- uses: latest_fact_rows
SELECT is_remote, count(*) AS postings,
       (2000 * postings // (SELECT count(*) FROM latest_fact_rows) + 1) // 2 / 10 AS pct
FROM latest_fact_rows GROUP BY is_remote ORDER BY postings DESC, is_remote
