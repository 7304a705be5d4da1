WITH verdicts AS (
    SELECT snapshot_date,
           regexp_full_match(coalesce(title, ''), '[ \t\r\n]*') AS title_present,
           regexp_full_match(coalesce(company, ''), '[ \t\r\n]*') AS company_present,
           starts_with(apply_url, 'https://') IS NOT TRUE AS url_https,
           posted_at IS NULL AS posted_known,
           (posted_at > last_seen_at) IS TRUE AS posted_not_future,
           is_active AND job_id > min(job_id) OVER (PARTITION BY snapshot_date, dedup_hash, is_active) AS content_unique
    FROM silver_jobs
)
SELECT snapshot_date, rule, count(*) AS checked, count(*) FILTER (broken) AS violations, NOT bool_or(broken) AS passed
FROM verdicts UNPIVOT (broken FOR rule IN
    (title_present, company_present, url_https, posted_known, posted_not_future, content_unique))
GROUP BY ALL
