-- uses: latest_fact_rows, skill_mentions
WITH RECURSIVE mentions AS (
    SELECT job_id, skill, jobs, count(*) OVER (PARTITION BY skill) / jobs AS share
    FROM (SELECT *, count(*) OVER () AS jobs FROM latest_fact_rows) JOIN skill_mentions USING (snapshot_date, job_id)
), subsets AS (
    SELECT job_id, jobs, [skill] AS members, share AS expected_share FROM mentions
    UNION ALL
    SELECT s.job_id, s.jobs, list_append(members, skill), expected_share * share
    FROM subsets s JOIN mentions m ON m.job_id = s.job_id AND skill > members[-1]
)
SELECT array_to_string(members, '|') AS skills, len(members)::INTEGER AS set_size, count(*) AS postings,
       postings / jobs / max(expected_share) AS lift
FROM subsets
WHERE len(members) > 1
GROUP BY members, jobs
HAVING postings >= 2 AND postings * 100 >= jobs
