-- Feed pages with their JSON body, which is null exactly if the page failed.
SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS landing_date,
       CASE WHEN error IS NULL AND json_valid(payload) THEN payload END::JSON AS body
FROM feed_pages
