SELECT *
FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END::JSON AS posting FROM bronze_postings)
WHERE json_type(posting) = 'OBJECT'
