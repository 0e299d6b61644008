-- The nearest registry name of each unregistered statement name, by comparing all pairs. DuckDB counts edits in bytes,
-- so the characters of a pair are first recoded as one byte each.
WITH statement_names AS (
    SELECT DISTINCT nullif(upper(translate(strip_accents(trim(instituicao, ' ')), 'ºª', 'OA')), '') AS statement_name
    FROM {{ statement_rows }} ANTI JOIN {{ registry_rows }} USING (root)
    WHERE statement_name IS NOT NULL
), candidates AS (
    SELECT DISTINCT root, nullif(upper(translate(strip_accents(trim(nome_entidade, ' ')), 'ºª', 'OA')),
        '') AS registry_name
    FROM {{ registry_rows }}
    WHERE root IS NOT NULL
), pairs AS (
    SELECT *, array_to_string(list_distinct(regexp_extract_all(statement_name || registry_name, '[^ -~]')), '') AS wide,
        array_to_string([chr(code::INT) FOR code IN range(1, 32)], '') AS narrow
    FROM statement_names JOIN candidates ON abs(length(statement_name) - length(registry_name)) <= 4
), near AS (
    SELECT *, levenshtein(translate(statement_name, wide, narrow), translate(registry_name, wide, narrow)) AS distance
    FROM pairs
    WHERE distance <= 4
    QUALIFY row_number() OVER (PARTITION BY statement_name ORDER BY distance, root, registry_name) = 1
)
SELECT statement_name, root, registry_name, distance::INT AS distance
FROM statement_names LEFT JOIN near USING (statement_name)
