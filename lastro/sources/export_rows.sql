-- The first 1,388 rows and 40 columns of every headed export.
WITH files AS (SELECT file_id, content FROM statement_files WHERE file_name = 'receita_lucro.csv'),
lines AS (
    SELECT file_id, line_no AS row_no, line, ',' AS separator FROM {{ filled_lines }} WHERE line_no BETWEEN 1 AND 1388
), parsed AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(field, '-?\d+(\.\d\d?)?') THEN TRY_CAST(field AS DECIMAL(20, 2)) END
            FOR field IN fields
        ] AS amounts
    FROM {{ delimited_fields }}
)
SELECT * EXCLUDE (juros_capital_social_cooperativas_k) FROM {{ statement_columns }}
