-- uses: parsed_pages, sound_pages
SELECT fetch_id, page, source, token, error,
       CASE WHEN error IS NOT NULL THEN 'request_error'
            WHEN coalesce(payload, '') = '' THEN 'no_body' ELSE 'invalid_json' END AS reason,
       (SELECT count(body) FROM parsed_pages other WHERE other.fetch_id = f.fetch_id) AS pages_lost,
       EXISTS (SELECT 1 FROM sound_pages s WHERE s.source = f.source AND s.token = f.token
               AND s.landing_date = f.landing_date AND s.fetched_at > f.fetched_at) AS recovered
FROM (SELECT * FROM parsed_pages WHERE body IS NULL QUALIFY page = min(page) OVER (PARTITION BY fetch_id)) f
