-- Replies with status 200 whose body is a JSON object with an array of objects in "value".
WITH parsed AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM feed_responses)
SELECT * EXCLUDE (body, document), json_extract(document, '$.value[*]') AS records
FROM parsed
WHERE http_status = 200
    AND json_type(document, '$.value') = 'ARRAY'
    AND list_has_all(['OBJECT'], json_type(document, '$.value[*]'))
