-- uses: latest_fact_rows
WITH texts AS (
    SELECT job_id, company, title, regexp_extract_all(lower(concat_ws(' ', title, description)), '[a-z0-9]+') AS words,
           count(*) OVER () AS jobs, len(words) / avg(len(words)) OVER () AS relative_length
    FROM latest_fact_rows
), hits AS (
    SELECT *, count(*) AS repeats
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM texts)
    WHERE word IN ('data', 'engineer', 'python', 'stream')
    GROUP BY ALL
), scored AS (
    SELECT job_id, company, title,
           sum(ln(1 + (jobs - holding + 0.5) / (holding + 0.5))
               * 2.2 * repeats / (repeats + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS holding FROM hits)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, job_id))::INTEGER AS place, *
FROM scored ORDER BY place LIMIT 50
