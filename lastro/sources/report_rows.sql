-- The data lines of every download of a quarterly report.
WITH numbered AS (
    SELECT * EXCLUDE (content, texts), generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS texts FROM statement_files)
    WHERE file_name GLOB 'dados_*.csv'
), before_footer AS (
    SELECT * FROM numbered
    QUALIFY NOT bool_or(line LIKE 'TCB - Tipo de Consolidado Bancário%') OVER (PARTITION BY file_id ORDER BY line_no)
), lines AS (
    SELECT * REPLACE (trim(line, ' ') AS line), ';' AS separator
    FROM before_footer
    WHERE line_no > 3 AND trim(line, ' ') != ''
), parsed AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(field, '-?(\d+|\d{1,3}(\.\d{3})+)(,\d\d?)?')
                THEN TRY_CAST(replace(replace(field, '.', ''), ',', '.') AS DECIMAL(20, 2)) END
            FOR field IN fields
        ] AS amounts
    FROM {{ delimited_fields }}
)
SELECT * FROM {{ statement_columns }}
