-- uses: feed_records, sound_pages, select_boards
SELECT *
FROM feed_records r
WHERE fetch_id IN (SELECT fetch_id FROM sound_pages)
  AND EXISTS (SELECT 1 FROM select_boards b
              WHERE b.source = r.source AND (b.token = r.board_token OR b.source = 'arbeitnow'))
