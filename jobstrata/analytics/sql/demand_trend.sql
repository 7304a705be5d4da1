-- uses: silver_to_gold_demand
SELECT snapshot_date, role, job_count FROM silver_to_gold_demand ORDER BY snapshot_date DESC, job_count DESC, role
