-- uses: demand_change
WITH lines AS (
    SELECT role, max(snapshot_date) AS latest, if(count(*) > 1, regr_slope(job_count, day), 0) AS slope,
           avg(job_count) - slope * avg(day) AS level
    FROM (SELECT *, snapshot_date - max(snapshot_date) OVER () AS day FROM demand_change)
    GROUP BY role
)
SELECT role, latest + ahead AS forecast_date, if(abs(slope) < 1e-9, 0, slope) AS slope_per_day,
       if(level + slope * ahead < 1e-9, 0, level + slope * ahead) AS forecast
FROM (SELECT *, unnest([7, 14, 21, 28]) AS ahead FROM lines)
