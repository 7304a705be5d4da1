-- uses: parsed_pages
SELECT source, date_trunc('hour', timezone('UTC', fetched_at)) AS hour_start, count(*) AS pages,
       count(*) - count(body) AS failed_pages, failed_pages / count(*) AS failure_rate,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM parsed_pages
GROUP BY 1, 2
