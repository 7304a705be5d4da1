-- uses: posting_role_bridge, skill_mentions
SELECT snapshot_date, role, skill, count(*) AS postings, count(*) / max(role_jobs) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot_date, role) AS role_jobs FROM posting_role_bridge)
JOIN skill_mentions USING (snapshot_date, job_id)
GROUP BY ALL
