-- uses: salary_ranges
WITH offers AS (
    SELECT source_job_id, title, currency, (yearly_min + yearly_max) / 2 AS pay
    FROM salary_ranges WHERE valid
    QUALIFY position = min(position) OVER (PARTITION BY source_job_id, currency)
)
SELECT role, currency, count(*) AS postings,
       quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS median, quantile_cont(pay, 0.75) AS p75
FROM (SELECT DISTINCT offers.*, role FROM offers JOIN role_patterns ON contains(lower(title), pattern))
GROUP BY ALL
