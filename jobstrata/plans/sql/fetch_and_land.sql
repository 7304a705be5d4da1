-- uses: fetch_board_feeds, parsed_pages, explode_feed_postings
-- A walk ends at its first page without a next link, and counts if that page and all before it are there and sound.
WITH walks AS (
    SELECT fetch_id, page AS last_page
    FROM (SELECT *, (json_type(body, '$.links.next') = 'VARCHAR' AND (body ->> '$.links.next') <> '') IS TRUE AS leads_on
          FROM parsed_pages WHERE source = 'arbeitnow' AND page >= 1)
    QUALIFY sum(leads_on::INTEGER) OVER (PARTITION BY fetch_id ORDER BY page) = page - 1
        AND body IS NOT NULL AND NOT leads_on
)
SELECT board.source, board.token, count(source_job_id) AS postings
FROM fetch_board_feeds board
LEFT JOIN walks ON walks.fetch_id = board.fetch_id AND board.source = 'arbeitnow'
LEFT JOIN explode_feed_postings entry ON entry.fetch_id = board.fetch_id AND entry.page <= coalesce(last_page, 1)
WHERE status = 'ok' AND (board.source <> 'arbeitnow' OR last_page IS NOT NULL)
GROUP BY ALL
