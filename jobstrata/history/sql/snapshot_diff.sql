WITH steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM silver_jobs)
    QUALIFY previous_date IS NOT NULL
), newer AS (SELECT * FROM steps JOIN silver_jobs USING (snapshot_date)),
older AS (SELECT steps.*, s.* EXCLUDE (snapshot_date) FROM steps JOIN silver_jobs s ON s.snapshot_date = previous_date)
SELECT snapshot_date, job_id, previous_date,
       CASE WHEN o.source IS NULL THEN 'added' WHEN n.source IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN n.company IS DISTINCT FROM o.company THEN 'company' END,
           CASE WHEN n.title IS DISTINCT FROM o.title THEN 'title' END,
           CASE WHEN n.location IS DISTINCT FROM o.location THEN 'location' END,
           CASE WHEN n.is_remote IS DISTINCT FROM o.is_remote THEN 'is_remote' END,
           CASE WHEN n.apply_url IS DISTINCT FROM o.apply_url THEN 'apply_url' END,
           CASE WHEN n.posted_at IS DISTINCT FROM o.posted_at THEN 'posted_at' END,
           CASE WHEN n.is_active IS DISTINCT FROM o.is_active THEN 'is_active' END,
           CASE WHEN n.description IS DISTINCT FROM o.description THEN 'description' END) END AS changed_columns
FROM newer n FULL JOIN older o USING (snapshot_date, previous_date, job_id)
WHERE changed_columns IS DISTINCT FROM ''
