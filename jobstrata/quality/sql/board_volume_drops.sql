-- uses: board_sightings
WITH starts AS (SELECT source, board_token, min(landing_date) AS first_landed FROM board_sightings GROUP BY ALL),
runs AS (SELECT DISTINCT landing_date FROM board_sightings),
volumes AS (
    SELECT source, board_token, landing_date, count(source_job_id) AS postings
    FROM starts JOIN runs ON landing_date >= first_landed
    LEFT JOIN board_sightings USING (source, board_token, landing_date)
    GROUP BY ALL
)
SELECT *, (median(postings) OVER recent)::BIGINT AS usual
FROM volumes
WINDOW recent AS (PARTITION BY source, board_token ORDER BY landing_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 5 AND usual >= 4 AND postings * 2 < usual
