-- uses: fact_rows
WITH ages AS (SELECT DISTINCT snapshot_date, max(snapshot_date) OVER () - snapshot_date AS age FROM silver_jobs),
sides AS (
    SELECT trim(regexp_replace(lower(coalesce(company, '')), '[^a-z0-9]+', ' ', 'g')) AS company_form,
           age = 0 AS is_now, count(*) OVER (PARTITION BY company_form, dedup_hash) = 1 AS on_one_side
    FROM fact_rows JOIN ages USING (snapshot_date)
    WHERE age = 0 OR age = (SELECT min(age) FROM ages WHERE age >= 14)
)
SELECT company_form, count(*) FILTER (is_now) AS postings_now, count(*) FILTER (NOT is_now) AS postings_before,
       count(*) FILTER (is_now AND on_one_side) AS new_jobs, count(*) FILTER (NOT is_now AND on_one_side) AS gone_jobs
FROM sides
GROUP BY ALL
