-- uses: backfill_snapshots
SELECT * FROM backfill_snapshots WHERE snapshot_date = (SELECT max(landing_date) FROM bronze_postings)
