-- The rows of `lines`, with each `line` cut into `fields` at its `separator`, honouring double quotes.
SELECT *,
    [
        nullif(CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END,
            '')
        FOR field IN regexp_extract_all(line || separator, '("(?:[^"]|"")*"|[^' || separator || ']*)' || separator, 1)
    ] AS fields
FROM lines
