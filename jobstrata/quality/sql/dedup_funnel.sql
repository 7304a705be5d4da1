-- uses: keyed_records
WITH silver AS (
    SELECT *, min(job_id) OVER content AS kept_id, arg_min(source, job_id) OVER content AS kept_source
    FROM keyed_records WHERE preference = 1
    WINDOW content AS (PARTITION BY dedup_hash)
), fates (source, fate) AS (
    SELECT source, 'no id' FROM bronze_postings WHERE coalesce(source_job_id, '') = ''
    UNION ALL SELECT source, 'superseded' FROM keyed_records WHERE preference > 1
    UNION ALL
    SELECT source, CASE WHEN job_id = kept_id THEN 'kept' WHEN source = kept_source THEN 'same' ELSE 'other' END
    FROM silver
)
SELECT source, count(*) AS bronze_rows, count(*) FILTER (fate = 'no id') AS missing_id,
       count(*) FILTER (fate = 'superseded') AS superseded, count(*) FILTER (fate = 'same') AS merged_same_source,
       count(*) FILTER (fate = 'other') AS merged_other_source, count(*) FILTER (fate = 'kept') AS fact_rows
FROM fates
GROUP BY source
