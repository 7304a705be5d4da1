-- uses: parsed_pages
WITH saved AS (SELECT * FROM parsed_pages WHERE source = 'arbeitnow'),
wanted AS (SELECT DISTINCT fetch_id, unnest([1, 2]) AS page FROM saved),
steps AS (
    SELECT fetch_id, page, coalesce(len(json_extract(body, '$.data[*]')), 0) AS entries,
           CASE WHEN source IS NULL THEN 'missing'
                WHEN body IS NULL THEN 'failed'
                WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                WHEN (json_type(body, '$.links.next') = 'VARCHAR' AND (body ->> '$.links.next') <> '') IS NOT TRUE
                THEN 'last_page'
                WHEN page = 2 THEN 'cap' END AS stop
    FROM wanted LEFT JOIN saved USING (fetch_id, page)
    QUALIFY page <= min(CASE WHEN stop IS NOT NULL THEN page END) OVER (PARTITION BY fetch_id)
)
SELECT fetch_id, count(*) FILTER (stop IS NULL OR stop IN ('last_page', 'cap'))::INTEGER AS pages_read,
       max(stop) AS stop_reason, if(max(stop) IN ('missing', 'failed'), 0, sum(entries))::BIGINT AS entries
FROM steps
GROUP BY fetch_id
