-- uses: rebuilt_silver, backfill_snapshots
WITH runs AS (SELECT DISTINCT landing_date AS snapshot_date FROM bronze_postings ORDER BY 1 DESC LIMIT 2),
expected AS (SELECT snapshot_date, unnest(['silver', 'fact_job_posting', 'demand_by_role']) AS dataset FROM runs),
stored (snapshot_date, dataset, measure) AS (
    SELECT snapshot_date, 'silver', is_remote::BIGINT FROM rebuilt_silver
    UNION ALL SELECT snapshot_date, 'fact_job_posting', is_remote::BIGINT FROM rebuilt_silver WHERE in_fact
    UNION ALL SELECT snapshot_date, 'demand_by_role', job_count FROM backfill_snapshots
)
SELECT snapshot_date, dataset, count(measure) AS row_count, coalesce(sum(measure), 0)::BIGINT AS measure_total
FROM expected LEFT JOIN stored USING (snapshot_date, dataset)
GROUP BY ALL
