-- uses: fact_rows, silver_to_gold_demand
SELECT 'fact_job_posting' AS table_name, snapshot_date, count(*) AS row_count, count(*) AS measure_total
FROM fact_rows GROUP BY snapshot_date
UNION ALL
SELECT 'demand_by_role', snapshot_date, count(*), sum(job_count)::BIGINT
FROM silver_to_gold_demand GROUP BY snapshot_date
