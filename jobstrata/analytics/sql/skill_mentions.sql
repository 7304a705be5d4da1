-- uses: fact_rows
-- A term stands alone if some two neighbouring pieces of the text around it have no word character next to it.
WITH cuts AS (
    SELECT snapshot_date, job_id, skill, term, string_split(' ' || lower(description) || ' ', term) AS pieces
    FROM fact_rows JOIN skill_terms ON term <> '' AND contains(lower(description), term)
), occurrences AS (SELECT *, unnest(range(1, len(pieces))) AS n FROM cuts)
SELECT DISTINCT snapshot_date, job_id, skill
FROM occurrences
WHERE NOT regexp_matches(right(term || pieces[n], 1) || left(pieces[n + 1] || term, 1), '[a-z0-9+#]')
