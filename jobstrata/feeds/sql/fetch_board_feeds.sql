-- uses: select_boards, parsed_pages
SELECT b.pos, b.source, b.token,
       CASE WHEN p.fetch_id IS NULL THEN 'unreachable' WHEN p.body IS NULL THEN 'failed' ELSE 'ok' END AS status,
       p.fetch_id, CASE WHEN p.body IS NOT NULL THEN p.payload END AS payload
FROM select_boards b
LEFT JOIN parsed_pages p ON p.page = 1 AND p.source = b.source AND (p.token = b.token OR b.source = 'arbeitnow')
QUALIFY row_number() OVER (PARTITION BY b.pos ORDER BY p.fetched_at DESC, p.fetch_id DESC) = 1
