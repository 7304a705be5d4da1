-- uses: feed_entries
WITH chosen AS (
    SELECT fetch_id, page, position, source,
           json_extract(posting, CASE
               WHEN source = 'lever' THEN '$.createdAt'
               WHEN source = 'arbeitnow' THEN '$.created_at'
               WHEN source = 'ashby' THEN '$.publishedAt'
               WHEN json_type(posting, '$.updated_at') = 'VARCHAR' AND (posting ->> '$.updated_at') <> ''
               THEN '$.updated_at'
               ELSE '$.first_published' END) AS sent,
           CASE source WHEN 'lever' THEN 1000 WHEN 'arbeitnow' THEN 1000000 END AS micros_per_tick
    FROM feed_entries
    WHERE source_job_id IS NOT NULL
), counted AS (
    SELECT *, CASE WHEN json_type(sent) LIKE '%BIGINT' THEN (sent ->> '$')::HUGEINT * micros_per_tick END AS micros
    FROM chosen
), texts AS (
    SELECT *, CASE WHEN micros_per_tick IS NULL AND json_type(sent) = 'VARCHAR' THEN sent ->> '$'
                   WHEN micros BETWEEN -62135596800000000 AND 253402300799999999
                   THEN make_timestamp(micros::BIGINT)::VARCHAR || 'Z' END AS text
    FROM counted
), parts AS (
    SELECT *, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(?:(:[0-5]\d)(?:\.(\d+))?)?'
            || '(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$',
        ['day', 'minute', 'second', 'fraction', 'zone']) AS part
    FROM texts
), clocks AS (
    SELECT *, replace(part.zone, 'Z', '+00:00') AS zone,
           replace(part.day || 'T' || coalesce(nullif(part.minute, ''), '00:00')
                   || coalesce(nullif(part.second, ''), ':00')
                   || '.' || rpad(part.fraction, 6, '0'), '.000000', '') AS clock
    FROM parts
), checked AS (
    SELECT *, CASE WHEN clock NOT LIKE '0000%' THEN try_cast(clock AS TIMESTAMP) END AS local_time FROM clocks
)
SELECT fetch_id, page, position, source,
       CASE WHEN local_time IS NOT NULL THEN clock || zone END AS posted_text,
       local_time - to_minutes(CASE WHEN zone = '' THEN 0
           ELSE (zone[2:3]::INTEGER * 60 + zone[5:6]::INTEGER) * if(zone[1] = '-', -1, 1) END) AS posted_at
FROM checked
