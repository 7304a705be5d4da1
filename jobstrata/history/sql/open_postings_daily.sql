-- uses: posting_lifecycle
WITH calendar AS (
    SELECT source, unnest(generate_series(min(first_seen), max(last_seen), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM posting_lifecycle GROUP BY source
)
SELECT source, calendar_date, count(*) FILTER (first_seen = calendar_date) AS opened,
       count(*) FILTER (closed_on = calendar_date) AS closed,
       count(*) FILTER (first_seen <= calendar_date AND (closed_on IS NULL OR closed_on > calendar_date))
           AS open_postings
FROM calendar JOIN posting_lifecycle USING (source)
GROUP BY ALL
