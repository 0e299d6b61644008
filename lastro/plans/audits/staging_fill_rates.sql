-- Null, blank and filled values per business column.
WITH profiles AS (
    SELECT 'bancos' AS source, coalesce(list(COLUMNS(* EXCLUDE (data))), [])
    FROM bancos
    UNION ALL BY NAME
    SELECT 'cooperativas_credito' AS source, coalesce(list(COLUMNS(* EXCLUDE (data))), [])
    FROM cooperativas_credito
    UNION ALL BY NAME
    SELECT 'sociedades' AS source, coalesce(list(COLUMNS(* EXCLUDE (data))), [])
    FROM sociedades
    UNION ALL BY NAME
    SELECT 'administradoras_consorcio' AS source, coalesce(list(COLUMNS(* EXCLUDE (data))), [])
    FROM administradoras_consorcio
    UNION ALL BY NAME
    SELECT 'agencias' AS source, coalesce(list(COLUMNS(* EXCLUDE (data))), [])
    FROM agencias
    UNION ALL BY NAME
    SELECT 'info_cadastral_entidades' AS source, coalesce(list(COLUMNS(* EXCLUDE (data))), [])
    FROM info_cadastral_entidades
)
SELECT source, column_name, len(contents) AS total_rows,
    len([value FOR value IN contents IF value IS NULL]) AS null_rows,
    len([value FOR value IN contents IF trim(value, ' ') = '']) AS blank_rows,
    total_rows - null_rows - blank_rows AS filled_rows, 100 * filled_rows / nullif(total_rows, 0) AS filled_pct
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE contents)
