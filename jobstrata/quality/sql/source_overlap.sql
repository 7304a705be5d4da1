WITH listed AS (SELECT DISTINCT snapshot_date, source, dedup_hash FROM silver_jobs WHERE is_active),
sources AS (SELECT DISTINCT snapshot_date, source AS other_source FROM listed)
SELECT own.snapshot_date, own.source, other_source, count(*) AS jobs, count(other.source) AS shared,
       shared / jobs AS share
FROM listed own
JOIN sources ON sources.snapshot_date = own.snapshot_date AND other_source <> own.source
LEFT JOIN listed other
    ON other.snapshot_date = own.snapshot_date AND other.dedup_hash = own.dedup_hash AND other.source = other_source
GROUP BY 1, 2, 3
