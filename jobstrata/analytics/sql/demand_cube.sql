-- uses: fact_rows, posting_role_bridge
WITH jobs AS (
    SELECT snapshot_date, job_id, company, source, coalesce(role, 'Unclassified') AS role,
           if(is_remote, 'remote', 'onsite') AS work_mode
    FROM fact_rows LEFT JOIN posting_role_bridge USING (snapshot_date, job_id)
)
SELECT snapshot_date, grouping(role, source, work_mode)::INTEGER AS rolled_up, coalesce(role, 'ALL') AS role,
       coalesce(source, 'ALL') AS source, coalesce(work_mode, 'ALL') AS work_mode,
       count(DISTINCT job_id) AS postings, count(DISTINCT company) AS companies
FROM jobs
GROUP BY snapshot_date, CUBE (role, source, work_mode)
