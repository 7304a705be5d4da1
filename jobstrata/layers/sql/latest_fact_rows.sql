-- uses: fact_rows
SELECT * FROM fact_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_rows)
