-- The rows of `files`, once per non-blank `line` of their content, numbered from 0 in `line_no`.
SELECT * EXCLUDE (content, texts), generate_subscripts(texts, 1)::INT - 1 AS line_no, unnest(texts) AS line
FROM (SELECT *, [text FOR text IN regexp_split_to_array(content, '\r?\n') IF trim(text, ' ') != ''] AS texts FROM files)
