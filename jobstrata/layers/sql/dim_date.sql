-- uses: latest_fact_rows
WITH dated AS (
    SELECT timezone('UTC', coalesce(posted_at, first_seen_at))::DATE AS posted,
           timezone('UTC', first_seen_at)::DATE AS seen
    FROM latest_fact_rows
), calendar AS (
    SELECT unnest(generate_series(min(least(posted, seen)), max(greatest(posted, seen)), INTERVAL 1 DAY))::DATE
           AS date_key
    FROM dated
)
SELECT date_key, isoyear(date_key)::INTEGER AS iso_year, week(date_key)::INTEGER AS iso_week,
       isodow(date_key)::INTEGER AS weekday, date_trunc('month', date_key)::DATE AS month_start,
       count(posted) AS postings
FROM calendar LEFT JOIN dated ON posted = date_key
GROUP BY date_key
