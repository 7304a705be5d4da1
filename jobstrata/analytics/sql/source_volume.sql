-- uses: latest_fact_rows
SELECT source, count(*) AS postings FROM latest_fact_rows GROUP BY ALL ORDER BY postings DESC, source
