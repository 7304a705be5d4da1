-- uses: fact_rows, posting_role_bridge
WITH hirers AS (
    SELECT snapshot_date, role, company, count(*) AS postings,
           postings / sum(postings) OVER (PARTITION BY snapshot_date, role) AS share
    FROM fact_rows JOIN posting_role_bridge USING (snapshot_date, job_id)
    GROUP BY snapshot_date, role, company
)
SELECT snapshot_date, role,
       (row_number() OVER (PARTITION BY snapshot_date, role ORDER BY postings DESC, company))::INTEGER AS place,
       company, postings, share
FROM hirers
WHERE company IS NOT NULL
QUALIFY place <= 5
