-- uses: posting_lifecycle
WITH observed AS (SELECT * FROM posting_lifecycle QUALIFY first_seen > min(first_seen) OVER (PARTITION BY source)),
steps AS (
    SELECT source, d.days_open, count(*) AS at_risk,
           count(*) FILTER (o.days_open = d.days_open AND closed_on IS NOT NULL) AS closed,
           count(*) FILTER (o.days_open = d.days_open AND closed_on IS NULL) AS censored
    FROM (SELECT DISTINCT source, days_open FROM observed) d JOIN observed o USING (source)
    WHERE o.days_open >= d.days_open
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY source ORDER BY days_open) AS survival FROM steps
