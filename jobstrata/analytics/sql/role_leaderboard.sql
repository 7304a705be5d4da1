-- uses: silver_to_gold_demand
SELECT role, job_count FROM silver_to_gold_demand QUALIFY snapshot_date = max(snapshot_date) OVER ()
ORDER BY job_count DESC, role
