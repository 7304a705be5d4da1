-- The seven standing questions in Spark SQL, over the tables that `jobstrata catalog` registers. Each follows the
-- steps of the function of that name in jobstrata.analytics.market.
-- Run one with: python -m jobstrata sql LAKE "STATEMENT"

-- role_leaderboard: the roles most in demand now.
FROM demand_by_role
|> WHERE snapshot_date = (SELECT max(snapshot_date) FROM demand_by_role)
|> SELECT role, job_count
|> ORDER BY job_count DESC, role;

-- demand_trend: the demand per role over time, newest first.
FROM demand_by_role
|> SELECT snapshot_date, role, job_count
|> ORDER BY snapshot_date DESC, job_count DESC, role;

-- remote_split: remote against on-site jobs.
FROM fact_job_posting
|> WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_job_posting)
|> AGGREGATE count(*) AS postings GROUP BY snapshot_date, is_remote
|> SELECT is_remote, postings, double(round(postings * 100.0 / sum(postings) OVER (PARTITION BY snapshot_date), 1)) AS pct
|> ORDER BY postings DESC, is_remote;

-- top_companies: the twenty biggest hirers.
FROM fact_job_posting
|> WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_job_posting)
|> AGGREGATE count(*) AS postings GROUP BY company
|> ORDER BY postings DESC, company NULLS LAST
|> LIMIT 20;

-- source_volume: where the jobs are listed.
FROM fact_job_posting
|> WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_job_posting)
|> AGGREGATE count(*) AS postings GROUP BY source
|> ORDER BY postings DESC, source;

-- remote_by_source: which sources lean remote.
FROM fact_job_posting
|> WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_job_posting)
|> AGGREGATE count(*) AS postings, count_if(is_remote) AS remote_postings GROUP BY source
|> EXTEND double(round(remote_postings * 100.0 / postings, 1)) AS remote_pct
|> ORDER BY postings DESC, source;

-- search_postings: the first fifty jobs, by company, with a phrase in their title.
FROM fact_job_posting
|> WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_job_posting) AND contains(title_lower, 'data engineer')
|> ORDER BY company NULLS LAST, job_id
|> LIMIT 50
|> SELECT company, title, location, is_remote, apply_url;
