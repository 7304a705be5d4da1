-- uses: sound_pages, explode_feed_postings
SELECT landing_date, ['board', 'source', NULL, 'total'][grouping(source, token) + 1] AS level,
       coalesce(source, 'ALL') AS source, coalesce(token, 'ALL') AS token,
       count(source_job_id) AS postings, count(DISTINCT (source, token)) AS boards, count(DISTINCT source) AS sources
FROM sound_pages LEFT JOIN explode_feed_postings USING (fetch_id, page, source, token)
GROUP BY landing_date, ROLLUP (source, token)
