-- The plaza rows with numbers parsed.
SELECT delivery_id, line_no,
    CASE WHEN regexp_full_match(axles, '\d{1,9}') THEN axles::INT END AS axles,
    CASE WHEN regexp_full_match(plaza_id, '\d{1,9}') THEN plaza_id::INT END AS plaza_id,
    plaza_code
FROM {{ plaza_rows }}
