-- uses: board_sightings
SELECT source, source_job_id, sha256(source || '|' || source_job_id) AS job_id, count(DISTINCT board_token) AS boards,
       min(board_token) AS first_board, max(board_token) AS last_board,
       count(DISTINCT landing_date) FILTER (boards_that_day > 1) AS shared_dates
FROM (SELECT *, count(*) OVER (PARTITION BY source, source_job_id, landing_date) AS boards_that_day
      FROM board_sightings)
GROUP BY source, source_job_id
HAVING boards > 1
