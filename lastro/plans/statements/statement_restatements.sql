-- The institutions that differ between a report's first and last download.
WITH downloads AS (
    SELECT first(file_id ORDER BY downloaded_at, file_id) AS old_id,
        last(file_id ORDER BY downloaded_at, file_id) AS new_id
    FROM statement_files
    GROUP BY folder, file_name
    HAVING count(*) > 1
), first_lines AS (
    SELECT file_id, folder, file_name, lucro_liquido_soma_g_h_i AS net_income,
        CASE WHEN regexp_full_match(trim(codigo, ' '), '[0-9]{1,8}') THEN lpad(trim(codigo, ' '), 8, '0') END AS root,
        [*COLUMNS(* EXCLUDE (
            file_id, folder, file_name, downloaded_at, line_no, instituicao, codigo, conglomerado,
                codigo_conglomerado_financeiro, codigo_conglomerado_prudencial, tcb, tc, ti, cidade, uf, data
        ))] AS amounts
    FROM {{ report_rows }}
    WHERE root IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, root ORDER BY line_no) = 1
)
SELECT folder, file_name, root,
    CASE WHEN earlier.file_id IS NULL THEN 'added' WHEN later.file_id IS NULL THEN 'dropped' ELSE 'restated'
    END AS change,
    CASE WHEN change = 'restated'
        THEN len([i FOR i IN range(1, 31) IF earlier.amounts[i] IS DISTINCT FROM later.amounts[i]])::INT
    END AS changed_measures,
    earlier.net_income AS old_net_income, later.net_income AS new_net_income
FROM (SELECT * FROM first_lines WHERE file_id IN (SELECT old_id FROM downloads)) AS earlier
FULL JOIN (SELECT * FROM first_lines WHERE file_id IN (SELECT new_id FROM downloads)) AS later
    USING (folder, file_name, root)
WHERE changed_measures IS DISTINCT FROM 0
