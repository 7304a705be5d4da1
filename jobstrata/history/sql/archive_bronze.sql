SELECT * EXCLUDE (landing_date), count(*) AS copies,
       min(landing_date) AS first_landed, max(landing_date) AS last_landed,
       string_agg(landing_date::VARCHAR, ',' ORDER BY landing_date) AS landing_dates
FROM bronze_postings
GROUP BY ALL
