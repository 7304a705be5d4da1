-- uses: parsed_pages
SELECT * FROM parsed_pages WHERE fetch_id NOT IN (SELECT fetch_id FROM parsed_pages WHERE body IS NULL)
