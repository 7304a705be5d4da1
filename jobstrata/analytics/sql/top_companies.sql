-- uses: latest_fact_rows
SELECT company, count(*) AS postings
FROM latest_fact_rows GROUP BY ALL ORDER BY postings DESC, company NULLS LAST LIMIT 20
